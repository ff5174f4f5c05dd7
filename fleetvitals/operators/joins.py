"""Join and union helpers shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.partitioning import with_min_shuffle_partitions, spread, tasks_for
from fleetvitals.sources.schemas import SNAPSHOT_KEY
from fleetvitals.workspace import checkpointed

# Catalog rows hold a few names of at most 128 characters, so this caps a broadcast at tens of megabytes.
MAX_BROADCAST_ROWS = 100_000
# Maximum number of (word index, bitmask) pairs in a Bloom filter, regardless of the number of keys.
SIEVE_WORDS = 1 << 19


def may_broadcast(row_count: int) -> bool:
    return row_count <= MAX_BROADCAST_ROWS


def is_small(lookup: DataFrame) -> bool:
    """Count the rows of ``lookup`` and return whether it is small enough to broadcast."""
    return may_broadcast(lookup.count())


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint ``lookup`` and add a broadcast hint if it is small; otherwise leave it for a shuffle join."""
    lookup = checkpointed(lookup)
    return F.broadcast(lookup) if is_small(lookup) else lookup


def filter_to_snapshots(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the fact rows whose snapshot is in ``snapshots``."""
    return facts.join(snapshots.select(SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi")


def repartition_and_join(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition both sides by ``key``, deduplicate ``lookup`` on it, and inner join them."""
    tasks = tasks or tasks_for(df)
    lookup = spread(lookup, key, tasks).dropDuplicates(key)
    return spread(df, key, tasks).join(
        lookup.hint("shuffle_hash") if tasks > 1 else lookup, key
    )


def by_snapshot(
    facts: DataFrame, snapshots: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Filter like ``filter_to_snapshots``, repartitioning large inputs by snapshot for downstream aggregations."""
    tasks = tasks or tasks_for(facts)
    if tasks == 1:
        return filter_to_snapshots(facts, snapshots)
    return repartition_and_join(
        facts, snapshots.select(SNAPSHOT_KEY), SNAPSHOT_KEY, tasks
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``df`` for an exact join with a Bloom filter on ``keys``, keeping all matches and some false positives.

    ``df`` is not shuffled. The false positive rate is a few percent for millions of keys and grows with more keys.
    """
    key_hash = F.xxhash64(*keys.columns)
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    cast_keys = keys.to(df.select(keys.columns).schema.toNullable())
    bloom_filter = cast_keys.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that match ``keys`` on all of its columns (a semi join).

    Large inputs are Bloom filtered and the false positives are then removed. The rows are shuffled only if there
    are too many false positive keys to broadcast.
    """
    key, tasks = keys.columns, tasks_for(df)
    if tasks == 1:
        return df.join(keys, key, "left_semi")
    candidates = apply_bloom_filter(df.dropna(subset=key), keys)
    # Use a union because Spark would push an anti join below the aggregation, then shuffle and sort every row's key.
    combined_keys = union_all(
        [candidates.select(key), keys.withColumn("is_wanted", F.lit(True))]
    )
    flagged_keys = (
        with_min_shuffle_partitions(combined_keys, tasks)
        .groupBy(key)
        .agg(F.max("is_wanted").alias("is_wanted"))
    )
    false_positives = checkpointed(flagged_keys.filter("is_wanted IS NULL").select(key))
    if is_small(false_positives):
        return candidates.join(F.broadcast(false_positives), key, "left_anti")
    return repartition_and_join(candidates, keys, key)


def exclude_snapshots(facts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the fact rows whose snapshot is not in ``snapshots``."""
    return facts.join(snapshots.select(SNAPSHOT_KEY), SNAPSHOT_KEY, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tasks_for_scans(scans: Iterable[DataFrame]) -> int:
    """Apply ``tasks_for`` to the combined rows of several scans using a single count."""
    return tasks_for(union_all(scan.select() for scan in scans))
