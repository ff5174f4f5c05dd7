"""Turn raw documents into packed training sequences: filter by quality, remove boilerplate, deduplicate, then pack.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Each
stage receives the full output of the previous one. All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.llm import queries
from fleetvitals.llm.line_dedup import remove_repeated_lines
from fleetvitals.llm.quality import filter_by_quality_score
from fleetvitals.llm.simhash import drop_near_duplicates
from fleetvitals.workspace import IterationStateTable


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those whose text is null or has no words.

    The classifier is trained on the ``labels`` table in ``sf_dir``. Other rows pass through unchanged, including
    duplicates and rows with null ids.
    """
    return filter_by_quality_score(
        docs, queries.train_quality_model(docs, sf_dir), queries.MIN_QUALITY_SCORE
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute ``n_chars``.

    All rows and other columns are preserved, even if no text remains. Null text becomes an empty string.
    """
    cleaned = remove_repeated_lines(
        docs, queries.BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    )
    overrides = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cleaned.select(
        *(
            overrides.get(name, F.col("document")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group unchanged.

    Texts without words count as duplicates of each other. Rows with a null id are always kept.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents of any length into chunks and pack them into sequences, keeping related documents adjacent."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_dedup", remove_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks (empty for empty input).

    Each stage's output is written to shared storage and read back, so losing an executor only reruns its own tasks.
    That output is released once the next stage's output is complete.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    stage_table = IterationStateTable("stage")
    for _, stage in STAGES:
        docs = stage_table.write(stage(spark, docs, sf_dir))
    return docs
