"""Test user data erasure. The malformed JSON is synthetic."""

import shutil

import pytest

from tallywake.ingest.erasure import (
    EVENTS,
    erase_users,
    read_erasable_events,
    store_events,
)
from tallywake.sources.tables import ACTIVITY_LOG, PROFILE_CHANGES
from tests.support import assert_rows_equal, at, make_event, get_input_dirs, create_df


def whole(event_id, user_id, received_at):
    payload = {"props": "{", "amount_cents": 5}
    return make_event(
        event_id, at(99), user_id=user_id, received_at=received_at, **payload
    )


def change(user_id, minute, is_deleted=True):
    return minute, user_id, at(minute), at(0), is_deleted, None, None, None


DELIVERIES = [
    whole(1, 1, at(10)),
    whole(2, 1, at(10, microseconds=1)),
    whole(3, 2, at(0)),
    whole(4, None, at(0)),
]
CHANGES = [
    change(1, 5),
    change(1, 10),
    change(1, 20, False),
    change(2, 9, False),
    change(77, 1),
]
EXPECTED = [
    (1, None, None, True),
    (2, 1, "{", False),
    (3, 2, "{", False),
    (4, None, "{", False),
]


@pytest.fixture
def erase(spark, tmp_path):
    store_events(create_df(spark, ACTIVITY_LOG.schema, DELIVERIES * 2), tmp_path)
    return lambda rows: erase_users(
        create_df(spark, PROFILE_CHANGES.schema, rows), tmp_path, shutil.rmtree
    )


def assert_table_and_all_files_hold(spark, store_dir, expected):
    all_files_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{store_dir}/{EVENTS.name}"
    )
    for df in (read_erasable_events(spark, store_dir), all_files_df):
        with_amounts_df = df.filter("amount_cents = 5")
        assert_rows_equal(
            with_amounts_df["event_id", "user_id", "props", "is_erased"], expected
        )


def test_erasure_rewrites_only_affected_partitions_and_applies_to_later_loads(
    spark, tmp_path, erase
):
    original_dirs = get_input_dirs(read_erasable_events(spark, tmp_path))
    erase(CHANGES[1:])
    erase(CHANGES[:1])
    assert (
        len(original_dirs - get_input_dirs(read_erasable_events(spark, tmp_path))) == 1
    )
    store_events(
        create_df(spark, ACTIVITY_LOG.schema, [*DELIVERIES, whole(5, 1, at(7))]),
        tmp_path,
    )
    assert_table_and_all_files_hold(spark, tmp_path, [*EXPECTED, (5, None, None, True)])


def test_rerun_after_crash_completes_erasure(
    spark, tmp_path, erase, crash_at_next_commit
):
    crash_at_next_commit()
    with pytest.raises(OSError, match="simulated crash"):
        erase(CHANGES)
    erase(CHANGES)
    assert_table_and_all_files_hold(spark, tmp_path, EXPECTED)
