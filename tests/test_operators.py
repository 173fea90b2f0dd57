"""Test each operator against a brute-force implementation on random data with one hot key."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallywake.operators.asof import asof_join
from tallywake.operators.cube import cube_with_distinct
from tallywake.operators.dedupe import deduplicate_events_and_users, latest_per_key
from tallywake.operators.running import with_running_aggregates
from tallywake.operators.sessions import sessionize_spans
from tallywake.operators.slices import SLICE_COLUMN, find_cuts
from tallywake.operators.sliding import sliding_distinct
from tests.support import assert_rows_equal, at, create_df, get_physical_plan

with_and_without_slices = pytest.mark.parametrize("min_slice_rows", [20, 1_000_000])


@pytest.fixture
def dice():
    return random.Random(5)


def random_skewed_key(rng):
    return rng.choice([7, 7, 7, None, None, 8, rng.randrange(60)])


def assert_expected_slicing(result_df, min_slice_rows):
    assert (SLICE_COLUMN in get_physical_plan(result_df)) == (min_slice_rows == 20)


@with_and_without_slices
@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_brute_force(spark, dice, min_slice_rows, inclusive):
    def random_amount(key, ts):
        if key == 7 and ts == at(150):
            return None
        if ts == at(300) and dice.random() < 0.02:
            return math.nan
        return dice.choice([None, 2.5, -1.0])

    timestamps = [None, at(0), at(150), at(150), at(150, microseconds=1), at(300)]
    key_ts_pairs = [
        (random_skewed_key(dice), dice.choice(timestamps)) for _ in range(1500)
    ]
    rows = [
        (*pair, n, 1, random_amount(*pair), dice.randrange(10**6))
        for n, pair in enumerate(key_ts_pairs)
    ]

    expected, rows_by_key = [], defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2])):
        rows_by_key[row[0]].append(row)
        window_rows = rows_by_key[row[0]] if inclusive else rows_by_key[row[0]][:-1]
        amounts = [other[4] for other in window_rows if other[4] is not None]
        running_min = min((other[5] for other in window_rows), default=None)
        expected.append(
            (
                *row[:3],
                len(window_rows) or None,
                sum(amounts) if amounts else None,
                running_min,
            )
        )

    result_df = with_running_aggregates(
        create_df(
            spark,
            "k bigint, t timestamp_ntz, id bigint, n int, total double, low int",
            rows,
        ),
        ["k"],
        ["t", "id"],
        {"n": F.sum, "total": F.sum, "low": F.min},
        inclusive=inclusive,
        min_slice_rows=min_slice_rows,
    )
    assert_expected_slicing(result_df, min_slice_rows)
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("key", [[], ["name", "flag"]])
def test_running_aggregates_with_empty_or_composite_key(spark, key):
    constants = {"name": lit('"é\\'), "flag": lit(True), "n": lit(1)}
    df = spark.range(1000).withColumns(constants)
    result_df = with_running_aggregates(
        df, key, ["id"], {"n": F.sum}, min_slice_rows=20
    ).select("id", "n")
    assert_expected_slicing(result_df, 20)
    assert_rows_equal(result_df, [(n, n + 1) for n in range(1000)])


def test_find_cuts_splits_only_hot_key_into_balanced_slices(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(90_000).select("id", key.alias("k"), lit("same").alias("t"))
    cuts = find_cuts(df, ["k"], ["t", "id"], n_rows=90_000, min_slice_rows=1000)
    slice_sizes = cuts.assign(df).groupBy("k", SLICE_COLUMN).count().collect()
    assert max(size for _, _, size in slice_sizes) < 90_000 / 16
    assert len([k for k, _, _ in slice_sizes if k != -1]) == 1000


def test_find_cuts_returns_none_for_uniform_keys(spark):
    df = spark.range(90_000).withColumn("k", col("id") % 1000)
    assert find_cuts(df, ["k"], ["id"], n_rows=90_000, min_slice_rows=1000) is None


@with_and_without_slices
@pytest.mark.parametrize("n_versions", [0, 6, 500])
def test_asof_join_matches_brute_force(spark, dice, min_slice_rows, n_versions):
    def random_timestamp():
        return dice.choice(
            [None, at(150), at(150), *(at(dice.randrange(300)) for _ in range(2))]
        )

    rows = [
        (random_skewed_key(dice), random_timestamp(), dice.randrange(500))
        for _ in range(1200)
    ]
    versions = [
        (random_skewed_key(dice), random_timestamp(), n, dice.choice(["a", None]))
        for n in range(n_versions)
    ]

    def find_version_as_of(key, ts):
        if key is None or ts is None:
            return None, None, None
        candidates = [
            v[1:] for v in versions if v[0] == key and v[1] is not None and v[1] <= ts
        ]
        return max(candidates, default=(None, None, None))

    result_df = asof_join(
        create_df(spark, "k bigint, t timestamp_ntz, x int", rows),
        create_df(
            spark,
            "k bigint, since timestamp_ntz, id bigint, label string",
            versions * 2,
        ),
        key=["k"],
        time="t",
        valid_from="since",
        tie_break="id",
        min_slice_rows=min_slice_rows,
    )
    assert_expected_slicing(result_df, min_slice_rows)
    assert_rows_equal(
        result_df, [(*row, *find_version_as_of(*row[:2])) for row in rows]
    )


def test_asof_join_rejects_conflicting_column_names(spark):
    df = create_df(spark, "k int, t int, id int", [])
    with pytest.raises(ValueError, match=r"\['id', 't'\]"):
        asof_join(df, df, key=["k"], time="t", valid_from="t", tie_break="id")


@pytest.mark.parametrize("days", [1, 3, 7])
def test_sliding_distinct_matches_brute_force(spark, dice, days):
    def random_date():
        return date(1969, 12, 20) + timedelta(dice.randrange(30))

    rows = [
        (dice.choice(["a", None]), random_skewed_key(dice), random_date())
        for _ in range(900)
    ]
    windows = defaultdict(list)
    for (group, member, active_date), offset in product(rows, range(days)):
        windows[active_date - timedelta(offset), group].append(member)

    result_df = sliding_distinct(
        create_df(spark, "g string, m int, d date", rows), ["g"], "d", "m", days
    )
    assert_rows_equal(
        result_df.select("window_start", "window_end", "g", "n_rows", "n_members"),
        [
            (
                start,
                start + timedelta(days),
                group,
                len(members),
                len(set(members) - {None}),
            )
            for (start, group), members in windows.items()
        ],
    )


def test_cube_distinct_counts_are_exact_across_64_bit_id_range(spark, dice):
    ids = [None, -(2**63), 2**63 - 1, 2**32, 2**32 + 63, *range(-66, 130)]
    rows = [
        (dice.choice("xy"), dice.choice([1, None]), dice.choice(ids), 2)
        for _ in range(400)
    ]
    rows.append((None, 1, None, None))
    groups = defaultdict(list)
    for (a, b, member, amount), (grouping_a, grouping_b) in product(
        rows, product([0, 1], repeat=2)
    ):
        group_key = (
            2 * grouping_a + grouping_b,
            None if grouping_a else a,
            None if grouping_b else b,
        )
        groups[group_key].append((member, amount))

    def compute_measures(pairs):
        members, amounts = zip(*pairs, strict=True)
        return (
            len(pairs),
            len(set(members) - {None}),
            sum(filter(None, amounts)) or None,
        )

    df = create_df(spark, "a string, b int, m bigint, v int", rows)
    assert_rows_equal(
        cube_with_distinct(df, ["a", "b"], "m", ["v"]),
        [(*group_key, *compute_measures(pairs)) for group_key, pairs in groups.items()],
    )


def test_events_and_users_are_deduplicated_per_group(spark):
    rows = [("a", 1, 5, 7), ("a", 2, 5, 7), ("a", 3, None, None), (None, 4, 0, 7)]
    df = create_df(spark, "g string, event_id int, cents int, user_id int", rows * 2)
    events = [(*row[:3], None, 1) for row in rows]
    users = [
        ("a", None, None, 7, 0),
        ("a", None, None, None, 0),
        (None, None, None, 7, 0),
    ]
    assert_rows_equal(
        deduplicate_events_and_users(df, ["g"], ["cents"]), events + users
    )


def test_latest_per_key_takes_all_columns_from_latest_row(spark):
    rows = [
        ("old", 1, 1, 9),
        ("tie", 1, 2, 1),
        (None, 1, 2, 2),
        (None, 1, 2, 2),
        ("x", None, 0, 0),
    ]
    df = create_df(spark, "note string, k int, major int, minor int", rows)
    assert_rows_equal(latest_per_key(df, ["k"], ["major", "minor"]), rows[3:])


def test_nested_spans_share_session_with_enclosing_span(spark):
    spans = [(0, 500, 0), (10, 20, 0), (400, 410, 0), (530, 540, 0), (571, 571, 571)]
    schema = "user_id int, session_start timestamp_ntz, session_end timestamp_ntz"
    df = create_df(spark, schema, [(1, at(start), at(end)) for start, end, _ in spans])
    assert_rows_equal(
        sessionize_spans(df, timedelta(minutes=30)),
        [(1, *map(at, span)) for span in spans],
    )
