import pytest

from tallywake.sources import periods
from tallywake.sources.ledger import define_ledger_table, filter_new_rows
from tallywake.sources.store import Store
from tests.support import assert_rows_equal, at, get_input_dirs, create_df

LEDGER = define_ledger_table("seen", "id", "note string")
INPUT_SCHEMA = "id bigint, received_at timestamp_ntz"
SEEN_ROWS = [(1, at(weeks=-2)), (2, at(weeks=-1)), (3, at(10)), (4, at(150))]
LATER_ROWS = [(5, at(150, microseconds=1)), (6, at(days=1))]


@pytest.fixture
def offer(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    store = Store(session, str(tmp_path))
    store.insert(
        LEDGER,
        create_df(session, INPUT_SCHEMA, SEEN_ROWS).selectExpr("*", "'' AS note"),
    )
    return lambda rows: filter_new_rows(
        store, LEDGER, create_df(session, INPUT_SCHEMA, rows)
    )


def test_ledger_scan_is_pruned_to_week_partitions_of_incoming_rows(offer):
    late_arrivals = [(7, at(weeks=-9)), (8, at(weeks=-2)), (9, at(150))]
    new_df = offer([SEEN_ROWS[0], SEEN_ROWS[3], *late_arrivals, *LATER_ROWS])
    assert_rows_equal(new_df, late_arrivals + LATER_ROWS)
    assert {path.name for path in get_input_dirs(new_df)} == {
        "part=2024-02-19",
        "part=2024-03-04",
    }


def test_ledger_scan_is_skipped_when_all_incoming_rows_are_newer(offer):
    new_df = offer(LATER_ROWS)
    assert_rows_equal(new_df, LATER_ROWS)
    assert get_input_dirs(new_df) == set()


@pytest.mark.parametrize("limit", ["MAX_PERIODS", "_MAX_SLOTS"])
def test_ledger_scan_uses_coarser_periods_when_limit_is_exceeded(
    offer, monkeypatch, limit
):
    monkeypatch.setattr(periods, limit, 3)
    assert_rows_equal(offer(SEEN_ROWS + LATER_ROWS), LATER_ROWS)
