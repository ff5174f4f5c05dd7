"""Resolve blocked sessions to the head of their blocking chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.sources.schemas import SNAPSHOT_KEY
from fleetvitals.workspace import IterationStateTable, checkpointed

# Snapshots with up to this many blocked sessions are traversed as one array. Larger ones are resolved by joins.
MAX_WALKED_SESSIONS = 256

_LINK_COLUMNS = [*SNAPSHOT_KEY, "session_id", "blocking_session_id"]


def resolve_chains(
    links: DataFrame, max_walked_sessions: int = MAX_WALKED_SESSIONS
) -> DataFrame:
    """Add ``head_session_id``, ``chain_depth`` and ``chain_state`` to ``links`` (one row per blocked session).

    The state is ``chain`` if following blockers ends at a session that is not blocked, ``cycle`` if it leads
    back to the session itself, and ``behind_cycle`` otherwise. Head and depth are set only for ``chain``.
    """
    size_flags = links.groupBy(SNAPSHOT_KEY).agg(
        (F.count("*") > max_walked_sessions).alias("is_pile_up")
    )
    flagged_links = checkpointed(links.join(size_flags, SNAPSHOT_KEY))
    resolved = _resolve_by_array_walk(flagged_links.filter(~F.col("is_pile_up")))
    large_snapshots = flagged_links.filter("is_pile_up")
    return (
        resolved
        if large_snapshots.isEmpty()
        else resolved.unionByName(_resolve_by_pointer_jumping(large_snapshots))
    )


def _resolve_by_array_walk(links: DataFrame) -> DataFrame:
    """Traverse each snapshot's links by array position; position 0 marks a session that is not blocked."""
    sessions = F.col("links.session_id")
    blockers = F.col("links.blocking_session_id")

    def walk_chain(link: Column, index: Column) -> Column:
        def advance(acc: Column, _: Column) -> Column:
            next_position = F.element_at("ahead", acc["position"])
            next_state = F.struct(
                next_position.alias("position"), (acc["depth"] + 1).alias("depth")
            )
            return F.when(next_position.isin(0, index + 1), acc).otherwise(next_state)

        initial_state = F.struct((index + 1).alias("position"), F.lit(1).alias("depth"))
        return link.withField("start", index + 1).withField(
            "end", F.aggregate("ahead", initial_state, advance)
        )

    end_successor = F.element_at("ahead", F.col("end.position"))
    head = F.element_at("links", F.col("end.position"))["blocking_session_id"]
    return (
        links.groupBy(SNAPSHOT_KEY)
        .agg(
            F.collect_list(F.struct("session_id", "blocking_session_id")).alias("links")
        )
        .withColumn(
            "ahead",
            F.transform(
                blockers,
                lambda blocker: F.array_position(sessions, blocker).cast("int"),
            ),
        )
        .select("*", F.inline(F.transform("links", walk_chain)))
        .select(
            *_LINK_COLUMNS,
            *_chain_result_columns(
                end_successor == 0,
                end_successor == F.col("start"),
                head,
                F.col("end.depth"),
            ),
        )
    )


def _resolve_by_pointer_jumping(links: DataFrame) -> DataFrame:
    """Resolve chains by doubling each path per iteration, so a chain of n sessions takes about log2(n) joins.

    Sessions that never reach a head end up pointing into a cycle. Once an iteration finds no new head and the
    set of target sessions stops shrinking, that set is exactly the sessions on cycles.
    """
    target_key = [*SNAPSHOT_KEY, "reached"]
    is_unresolved = ~F.col("at_head")
    paths = links.select(
        *_LINK_COLUMNS,
        F.col("blocking_session_id").alias("reached"),
        F.lit(1).alias("depth"),
        F.lit(False).alias("at_head"),
    )
    state_table = IterationStateTable("chains")
    counts = ()
    previous_counts = None
    while counts != previous_counts:
        next_hops = paths.select(
            *SNAPSHOT_KEY,
            F.col("session_id").alias("reached"),
            F.struct("reached", "depth", "at_head").alias("onward"),
        )
        extended_paths = paths.join(next_hops, target_key, "left").select(
            *_LINK_COLUMNS,
            F.coalesce("onward.reached", "reached").alias("reached"),
            (F.col("depth") + F.zeroifnull("onward.depth")).alias("depth"),
            F.coalesce("onward.at_head", F.lit(True)).alias("at_head"),
        )
        paths = state_table.write(extended_paths)
        previous_counts = counts
        counts = (
            paths.filter(is_unresolved)
            .agg(F.count("*"), F.count_distinct(*target_key))
            .first()
        )

    cycle_sessions = paths.filter(is_unresolved).select(
        *SNAPSHOT_KEY,
        F.col("reached").alias("session_id"),
        is_unresolved.alias("on_cycle"),
    )
    return paths.join(
        cycle_sessions.distinct(), [*SNAPSHOT_KEY, "session_id"], "left"
    ).select(
        *_LINK_COLUMNS,
        *_chain_result_columns(
            F.col("at_head"), F.col("on_cycle"), F.col("reached"), F.col("depth")
        ),
    )


def _chain_result_columns(
    has_head: Column, on_cycle: Column, head: Column, depth: Column
) -> list[Column]:
    return [
        F.when(has_head, head).alias("head_session_id"),
        F.when(has_head, depth).alias("chain_depth"),
        F.when(has_head, "chain")
        .when(on_cycle, "cycle")
        .otherwise("behind_cycle")
        .alias("chain_state"),
    ]
