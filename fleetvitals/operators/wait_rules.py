"""Wait classification rules: patterns that map wait types to categories and flag benign waits as ignored.

A pattern must match the entire wait type, ignoring case and trailing spaces. ``%`` matches any sequence of
characters, ``_`` matches one character, and everything else is literal. Patterns are evaluated against distinct
wait types only; samples get their category through an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import name_key
from fleetvitals.operators.joins import broadcast_if_small
from fleetvitals.sources.schemas import SNAPSHOT_KEY

# Waits on code outside the server's own scheduler get this category regardless of which rule they match.
PREEMPTIVE = "PREEMPTIVE"
UNCATEGORISED = "Uncategorised"

_PREFIX_LENGTH = 4


def matching_rules(waits: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each distinct wait type with every matching rule, or with nulls if none matches.

    A pattern can only match types that start with its literal prefix (its first few characters before any wildcard).
    Using the prefix as the join key allows an equi-join; the full pattern is then evaluated on the candidates.
    """
    wait_key = name_key("wait_type")
    pattern = name_key("wait_pattern")
    prefixes = F.array_distinct(
        F.array(
            *(F.substring(wait_key, 1, length) for length in range(_PREFIX_LENGTH + 1))
        )
    )
    wait_types = (
        waits.select("wait_type").distinct().withColumn("stem", F.explode(prefixes))
    )
    rules_with_prefix = rules.withColumn(
        "rule_stem", F.regexp_extract(pattern, rf"\A[^%_]{{0,{_PREFIX_LENGTH}}}", 0)
    )
    matches_pattern = F.like(wait_key, F.replace(pattern, F.lit("\\"), F.lit("\\\\")))
    rule = F.struct("wait_pattern", "category_name", "is_ignored")
    return (
        wait_types.join(
            rules_with_prefix,
            (F.col("stem") == F.col("rule_stem")) & matches_pattern,
            "left",
        )
        .groupBy("wait_type")
        .agg(
            F.collect_list(F.when(F.col("wait_pattern").isNotNull(), rule)).alias(
                "rules"
            )
        )
        .select("wait_type", F.inline_outer("rules"))
    )


def all_categories(waits: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``matching_rules`` with the ``PREEMPTIVE`` category override used in reports."""
    return matching_rules(waits, rules).withColumn(
        "category_name", _category(F.col("category_name"))
    )


def best_category(waits: DataFrame, rules: DataFrame) -> DataFrame:
    """Build a lookup from each wait type to the category and ``is_ignored`` flag of its longest matching pattern."""
    match_priority = F.struct(
        -F.length("wait_pattern"), "wait_pattern", "category_name", "is_ignored"
    )
    return broadcast_if_small(
        matching_rules(waits, rules)
        .groupBy("wait_type")
        .agg(F.min(match_priority).alias("best"))
        .select(
            "wait_type",
            _category(F.coalesce("best.category_name", F.lit(UNCATEGORISED))).alias(
                "category_name"
            ),
            F.coalesce("best.is_ignored", F.lit(False)).alias("is_ignored"),
        )
    )


def pattern_coverage(rules: DataFrame, waits: DataFrame) -> DataFrame:
    """Return each rule with the number of distinct samples and servers it matches."""
    per_server = (
        waits.select(*SNAPSHOT_KEY, "wait_type")
        .distinct()
        .groupBy("wait_type", "server_id")
        .count()
    )
    match_counts = (
        per_server.join(matching_rules(waits, rules), "wait_type")
        .groupBy("wait_pattern")
        .agg(
            F.sum("count").alias("sample_rows"),
            F.count_distinct("server_id").alias("servers"),
        )
    )
    return rules.join(match_counts, "wait_pattern", "left").fillna(
        {"sample_rows": 0, "servers": 0}
    )


def _category(rule_category: Column) -> Column:
    return F.when(
        F.lower("wait_type").startswith(PREEMPTIVE.lower()), PREEMPTIVE
    ).otherwise(rule_category)
