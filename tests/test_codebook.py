"""Names are dictionary-encoded as integers for large shuffles and decoded losslessly."""

from unittest import mock

import pytest

from fleetvitals.history import FeedHistory
from fleetvitals.operators import codebook, counters
from fleetvitals.reports import Reports
from tests.bulk import land_fleet, patch_rows_per_task
from tests.support import values


@pytest.mark.parametrize(("max_codes", "still_named"), [(1, 3), (100, 1)])
def test_rare_unseen_and_null_names_round_trip_unencoded(spark, max_codes, still_named):
    names = [("a", "x"), ("a", "x"), ("A", "x"), ("a ", "x"), ("a", None), (None, None)]
    known = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(names)], "n int, kind string, name string"
    )
    unseen = spark.createDataFrame([(9, "b", "y")], known.schema)
    with mock.patch.object(codebook, "MAX_CODES", max_codes):
        encoder = codebook.DictionaryEncoder(known, ["kind", "name"])
    assert encoder.encode(known).filter("kind IS NOT NULL").count() == still_named
    combined = known.union(unseen)
    assert values(
        encoder.decode(encoder.encode(combined)).select(combined.columns)
    ) == values(combined)


def test_counter_collection_encodes_names_before_bulk_shuffle(landing, feeds):
    land_fleet(landing)
    with patch_rows_per_task(), mock.patch.object(
        counters, "by_snapshot", side_effect=counters.by_snapshot
    ) as spy:
        stored = FeedHistory(feeds).facts("perf_counters")
    assert spy.call_args.args[0].filter("counter_name = 'hits'").isEmpty()
    assert values(stored) == values(FeedHistory(feeds).facts("perf_counters")) != []


def test_counter_rollup_encodes_names_before_bulk_shuffle(landing, feeds):
    land_fleet(landing)
    with patch_rows_per_task(), mock.patch.object(
        counters, "spread", side_effect=counters.spread
    ) as spy:
        rollup = Reports(FeedHistory(feeds)).counter_rollup()
    assert spy.call_args.args[0].filter("counter_name = 'hits'").isEmpty()
    assert values(rollup) == values(Reports(FeedHistory(feeds)).counter_rollup()) != []
