"""The counter catalogue: which counters are stored, and which counter is another's base.

A rule matches a sample if, ignoring case and trailing spaces, the sample's object ends with the rule's, the
counters are equal, and the instances are equal or the rule has the wildcard and the sample is not the total.
All matching is therefore an equality join on the counter name, with the rest as a filter on the pairs.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import name_key, strip_service_prefix
from fleetvitals.operators.joins import is_small, may_broadcast, union_all

NAMES = ["object_name", "instance_name", "counter_name"]
NAME_KEYS = ["object_key", "instance_key", "counter_key"]

# In a rule, this instance stands for every instance but the total.
ALL_INSTANCES_PATTERN = "<* !_total>"
TOTAL_INSTANCE = "_total"
# The response-time histogram is typed as gauges but holds running totals.
HISTOGRAM_OBJECT = "batch resp statistics"

# Counter type codes, as the servers report them.
GAUGE_TYPE = 65792
CUMULATIVE_TYPE = 272696576
RATIO_TYPE = 537003264
AVERAGE_TYPE = 1073874176
BASE_TYPE = 1073939712


class CounterCatalog:
    """Counter rules, ready to be joined to samples.

    The rules are counted once. A catalogue within the broadcast bound is broadcast in all its forms, so the
    samples are never shuffled on their counter name; a larger one is joined by shuffle.
    """

    def __init__(self, rules: DataFrame):
        self.rules = rules
        self._size = rules.count()
        self._as_lookup = (
            F.broadcast if may_broadcast(self._size) else lambda lookup: lookup
        )
        self._keyed = _keyed(rules)

    @classmethod
    def of_enabled(cls, rules: DataFrame) -> Self:
        return cls(rules.filter("is_collected"))

    def needed(self, samples: DataFrame) -> DataFrame:
        """The samples whose counter some rule names: a cheap cut to make before anything is shuffled."""
        names = self._as_lookup(_required_counter_names(self.rules))
        return samples.join(
            names, _non_null_key("counter_name") == F.col("needs"), "left_semi"
        )

    def route(self, samples: DataFrame) -> DataFrame:
        """Send every sample to the counters that need it, once per rule; samples that none needs are dropped.

        A sample serves as the value of its own counter and, with ``is_base``, as the base of others.
        ``counter_key`` names the counter served, so one grouping on ``NAME_KEYS`` brings a value and its base
        together without a self-join. ``route_id`` names the rule; where rules overlap, the lowest
        ``precedence`` decides. ``has_own_rule`` is true on some copy of a base that a rule also matches in its
        own right.
        """
        values = self._keyed.selectExpr(
            "*", "rule_counter AS needs", "false AS is_base"
        )
        own_rules = self.rules.select(*map(name_key, NAMES)).toDF(
            "own_object", "own_instance", "own_counter"
        )
        may_overlap = f"own_instance = rule_instance OR '{ALL_INSTANCES_PATTERN}' IN (own_instance, rule_instance)"
        bases = self._keyed.selectExpr(
            "*", "rule_base AS needs", "true AS is_base"
        ).join(
            self._as_lookup(own_rules),
            F.expr(f"own_counter = needs AND ({may_overlap})"),
            "left",
        )
        routes = union_all([values, bases]).drop("rule")
        # A rule's base can pair with every other rule, so beyond a few hundred rules the routes are counted too.
        if may_broadcast(self._size * (self._size + 1)) or is_small(routes):
            routes = F.broadcast(routes)
        return (
            _with_name_keys(samples)
            .join(routes, F.expr(f"counter_key = needs AND {_rule_match_sql('rule')}"))
            .selectExpr(
                *samples.columns,
                "object_key",
                "instance_key",
                "rule_counter AS counter_key",
                "is_base",
                "precedence",
                "route_id",
                "is_histogram",
                f"{_rule_match_sql('own')} AS has_own_rule",
            )
        )

    def coverage(self, samples: DataFrame) -> DataFrame:
        """The rules with ``sample_rows``: how many distinct samples each matches, enabled or not."""
        covered = (
            _count_samples_per_series(samples)
            .join(self._as_lookup(self._keyed), _matches_series())
            .groupBy("rule")
            .agg(F.sum("sample_rows").alias("sample_rows"))
            .select("rule.*", "sample_rows")
        )
        return self.rules.join(covered, NAMES, "left").fillna({"sample_rows": 0})

    def uncollected(self, samples: DataFrame) -> DataFrame:
        """Counters that servers deliver but no enabled rule stores: ``switched_off``, or with ``no_rule``."""
        enabled = self._as_lookup(self._keyed.filter("is_enabled"))
        series = _count_samples_per_series(
            _with_name_keys(samples).join(enabled, _matches_series(), "left_anti")
        )
        reason = F.when(F.count("rule_counter") > 0, "switched_off").otherwise(
            "no_rule"
        )
        return (
            series.join(self._as_lookup(self._keyed), _matches_series(), "left")
            .groupBy(series.columns)
            .agg(reason.alias("reason"))
            .groupBy(
                strip_service_prefix("object_key").alias("object_key"),
                "counter_key",
                "reason",
            )
            .agg(
                F.sum("sample_rows").alias("sample_rows"),
                F.count_distinct("server_id").alias("servers"),
            )
        )


def matches_counter_names(counter_names: Sequence[str | None]) -> Column:
    """Whether a rule is for one of the counters, named as the reports spell them."""
    return F.lower(F.trim("counter_name")).isin(
        [F.lower(F.trim(F.lit(name))) for name in counter_names]
    )


def select_rules_with_bases(rules: DataFrame, is_wanted: Column) -> DataFrame:
    """The rules for the wanted rules' counters and their bases, so that other samples drop out at the scan."""
    return rules.join(
        _required_counter_names(rules.filter(is_wanted)),
        name_key("counter_name") == F.col("needs"),
        "left_semi",
    )


def _keyed(rules: DataFrame) -> DataFrame:
    """Rules in comparable form. Enabled ones go first, then exact instances, then longer objects."""
    keys = map(name_key, [*NAMES, "base_counter_name"])
    return (
        rules.select(F.struct(*NAMES), *keys, F.expr("is_collected IS TRUE"))
        .toDF(
            "rule",
            "rule_object",
            "rule_instance",
            "rule_counter",
            "rule_base",
            "is_enabled",
        )
        .selectExpr(
            "*",
            "xxhash64(rule_object, rule_instance) AS route_id",
            f"rule_object = '{HISTOGRAM_OBJECT}' AS is_histogram",
            f"""rank() OVER (
                PARTITION BY rule_counter
                ORDER BY is_enabled DESC, rule_instance = '{ALL_INSTANCES_PATTERN}', length(rule_object) DESC,
                    rule_base NULLS LAST) AS precedence""",
        )
    )


def _rule_match_sql(rule: str) -> str:
    """SQL for whether the columns ``<rule>_object`` and ``<rule>_instance`` cover a sample."""
    wildcard = f"{rule}_instance = '{ALL_INSTANCES_PATTERN}' AND instance_key <> '{TOTAL_INSTANCE}'"
    instance = f"has_instance AND (instance_key = {rule}_instance OR ({wildcard}))"
    return f"endswith(object_key, {rule}_object) AND {instance}"


def _matches_series() -> Column:
    return F.expr(f"counter_key = rule_counter AND {_rule_match_sql('rule')}")


def _required_counter_names(rules: DataFrame) -> DataFrame:
    return rules.select(
        F.explode(
            F.array(name_key("counter_name"), name_key("base_counter_name"))
        ).alias("needs")
    )


def _with_name_keys(samples: DataFrame) -> DataFrame:
    keys = {key: _non_null_key(name) for key, name in zip(NAME_KEYS, NAMES)}
    return samples.withColumns({**keys, "has_instance": F.isnotnull("instance_name")})


def _non_null_key(name: str) -> Column:
    """A key that is never null, which spares joins a null check that would compute it a second time."""
    return F.coalesce(name_key(name), F.lit(""))


def _count_samples_per_series(samples: DataFrame) -> DataFrame:
    distinct_samples = F.count_distinct("snapshot_time").alias("sample_rows")
    return _with_name_keys(samples.groupBy("server_id", *NAMES).agg(distinct_samples))
