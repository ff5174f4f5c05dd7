"""Synthetic text and DataFrames for testing the corpus operators."""

import os
import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block cell component_id digest document dropped fingerprint ids kept key label lines matches n_lines node offset "
    "payload position rank row score shard start text_hash token_ids vector weight"
).split()

ENGLISH_SYLLABLES = (
    "th er on an re he in ed nd ha at en es of or nt ea ti to it".split()
)
SPANISH_SYLLABLES = (
    "ción que os as ar ie ado mente ña ll rr ez ue co ga mi bo ja í ó".split()
)


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame from ``rows``, adding any ``CONFLICTING_COLUMNS`` not in the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    df = spark.createDataFrame(arrow_table, schema).repartition(num_partitions)
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMNS
            if name not in arrow_schema.names
        }
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: list[str] = ENGLISH_SYLLABLES
) -> str:
    """Generate sentences of random words built from ``syllables``."""

    def generate_sentence(length: int) -> str:
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
        ).capitalize()

    return " ".join(
        generate_sentence(min(9, num_words - start)) + "."
        for start in range(0, num_words, 9)
    )


def tokenizer_file(name: str = "word_bpe_49k") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def reference_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
