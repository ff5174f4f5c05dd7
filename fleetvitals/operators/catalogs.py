"""Upserts into the rule catalogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.functions.text import name_key


def upsert_rules(
    rules: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into a catalog and record each rule's outcome in ``change_kind``.

    Rules match on ``key_columns``, ignoring case and trailing spaces. A matched rule keeps its key spelling and
    takes the change's other columns (``updated``); an unmatched change is ``inserted``.
    """
    merge_key = F.struct(
        *(name_key(column).alias(column) for column in key_columns)
    ).alias("identity")
    _validate_change_keys(changes.select(merge_key), key_columns)
    existing = rules.select(merge_key, F.struct(*rules.columns).alias("old"))
    incoming = changes.select(merge_key, F.struct(*rules.columns).alias("new"))
    key_source = F.coalesce("old", "new")
    value_source = F.coalesce("new", "old")
    change_kind = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return existing.join(incoming, "identity", "full").select(
        *(
            (key_source if column in key_columns else value_source)[column].alias(
                column
            )
            for column in rules.columns
        ),
        change_kind.alias("change_kind"),
    )


def _validate_change_keys(change_keys: DataFrame, key_columns: Sequence[str]) -> None:
    has_null_key = F.concat(
        *(F.col("identity")[column] for column in key_columns)
    ).isNull()
    invalid_row = (
        change_keys.groupBy("identity")
        .count()
        .filter((F.col("count") > 1) | has_null_key)
        .first()
    )
    if invalid_row:
        raise ValueError(
            f"each change must fully name a rule of its own, but got {invalid_row.identity.asDict()}"
        )
