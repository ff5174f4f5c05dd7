"""Running array code over a DataFrame in pieces of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetvitals.workspace import ship_library

MEGABYTE = 1 << 20


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``, so that no other column is read or can clash; a null text becomes empty."""
    return documents.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )


def map_batches(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    max_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Apply ``transform``, which returns the columns of ``schema``, to batches of about ``max_bytes``.

    A batch is never empty and never cuts a row, so the working memory of a task follows ``max_bytes`` and the
    longest single row, not the size of a partition.
    """
    result = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _split_batch(batch, max_bytes):
                yield pa.record_batch(list(transform(part)), schema=result)
        pa.default_memory_pool().release_unused()

    ship_library(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def batch_column(
    rows: DataFrame,
    names: Sequence[str],
    compute: Callable[[pa.RecordBatch], pa.Array],
    data_type: str,
    max_bytes: int = 4 * MEGABYTE,
) -> Column:
    """A column that ``compute`` derives from the named ones, in batches as above. No other column leaves the JVM."""

    def run(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute(part)
                for part in _split_batch(
                    pa.record_batch(list(columns), names), max_bytes
                )
            ]
        )

    run.__name__ = compute.__name__
    ship_library(rows.sparkSession)
    return F.arrow_udf(run, data_type)(*names)


def _split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    sizes = np.full(batch.num_rows, 8 * batch.num_columns)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy().astype(
                np.int64
            )
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    shares = np.linspace(0, sizes.sum(), -(-sizes.sum() // max_bytes) + 1)
    for start, end in pairwise(
        np.unique(np.searchsorted(np.cumsum(sizes), shares, "right"))
    ):
        yield batch.slice(start, end - start)
