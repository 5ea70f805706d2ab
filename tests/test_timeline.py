"""Test point-in-time history against a brute-force reference on the unskewed, hot-key and hot-timestamp paths."""

import math
from random import Random

import pytest
from pyspark.sql.functions import col, when

from riskframe.operators import timeline
from riskframe.operators.measures import (
    Attribute,
    Count,
    CountValues,
    FirstTime,
    LastTime,
    Latest,
    Mean,
    Sum,
)
from riskframe.operators.skew import HOT_KEY_ROWS_CONF, detect_skew
from riskframe.operators.timeline import EventSource, History
from tests.support import assert_same_rows, frame, settings

SCHEMA = "id int, key string, t long, v double, flag boolean"


@pytest.fixture(
    params=[10_000, 90, 2], ids=["no busy key", "one busy key", "busy seconds"]
)
def any_way(spark, request):
    with settings(spark, {HOT_KEY_ROWS_CONF: request.param}):
        yield


def generate_random_rows(seed: int, n_rows: int) -> list[tuple]:
    choice = Random(seed).choice
    keys = ["hot", "hot", "hot", "a", "b", "", None]
    times = [*range(-20, 30), 200, 201, None]
    return [
        (
            i,
            choice(keys),
            choice(times),
            choice([0.25, -0.25, 7.5, 1e9, None]),
            choice([True, False, None]),
        )
        for i in range(n_rows)
    ]


def get_events_in_window(events, row, seconds=math.inf, inclusive=False):
    _, key, t, *_ = row
    key_events = [
        event for event in events if None not in (key, t, event[2]) and event[1] == key
    ]
    return [
        event for event in key_events if t - seconds <= event[2] <= t - (not inclusive)
    ]


def get_non_null_amounts(events):
    return [event[3] for event in events if event[3] is not None]


def test_every_measure_matches_brute_force(spark, any_way):
    rows = generate_random_rows(1, 200)
    other_rows = generate_random_rows(2, 100)
    base_measures = {
        "n": Count(seconds=3),
        "n_ever": Count(where="flag"),
        "filled": CountValues("v", seconds=6, inclusive=True),
        "total": Sum("v", seconds=6),
        "mean": Mean("v"),
        "first": FirstTime(seconds=6),
        "first_ever": FirstTime(),
    }
    other_measures = {
        "flagged": Count(where="flag", seconds=2),
        "last": LastTime(where="flag", inclusive=True),
        "last_recent": LastTime(seconds=4),
        "latest": Latest("v"),
    }

    def compute_expected_row(row):
        recent_amounts = get_non_null_amounts(get_events_in_window(rows, row, 6))
        prior_amounts = get_non_null_amounts(get_events_in_window(rows, row))
        latest_event = max(
            get_events_in_window(other_rows, row),
            key=lambda e: (e[2], -math.inf if e[3] is None else e[3]),
            default=None,
        )
        return (
            *row,
            len(get_events_in_window(rows, row, 3)),
            sum(bool(event[4]) for event in get_events_in_window(rows, row)),
            len(
                get_non_null_amounts(get_events_in_window(rows, row, 6, inclusive=True))
            ),
            sum(recent_amounts) if recent_amounts else None,
            sum(prior_amounts) / len(prior_amounts) if prior_amounts else None,
            min(
                (event[2] for event in get_events_in_window(rows, row, 6)), default=None
            ),
            min((event[2] for event in get_events_in_window(rows, row)), default=None),
            sum(bool(event[4]) for event in get_events_in_window(other_rows, row, 2)),
            max(
                (
                    event[2]
                    for event in get_events_in_window(other_rows, row, inclusive=True)
                    if event[4]
                ),
                default=None,
            ),
            max(
                (event[2] for event in get_events_in_window(other_rows, row, 4)),
                default=None,
            ),
            latest_event and latest_event[3],
        )

    base_df = frame(spark, SCHEMA, rows)
    history = History(
        base_df,
        "key",
        "t",
        base_measures,
        [EventSource(frame(spark, SCHEMA, other_rows), "t", other_measures)],
        block_seconds=7,
    )
    assert_same_rows(history.attach().collect(), map(compute_expected_row, rows))
    assert_same_rows(
        history.attach_to_some(base_df.filter("id < 40")).collect(),
        map(compute_expected_row, rows[:40]),
    )


def test_extreme_amount_only_affects_windows_containing_it(spark, any_way):
    extremes = [9e11, 1e300, 1e34, 3.4028235e38, 1.2345678e25, math.nan, math.inf]
    values = [
        value for extreme in extremes for value in (extreme, 25.0, 3e9, 4e-10, 4e-10)
    ]
    df = frame(
        spark, "key int, t long, v double", [(1, t, v) for t, v in enumerate(values)]
    )
    sums_df = timeline.trailing_sum(df, "key", "t", "v", seconds=2, name="total")
    expected = [
        (t, sum(values[max(t - 2, 0) : t]) if t else None) for t in range(len(values))
    ]
    assert_same_rows(sums_df.select("t", "total").collect(), expected)


def test_tiny_amounts_are_not_rounded_to_zero(spark, any_way):
    df = frame(
        spark,
        "key int, t long, v double",
        [(1, t, v) for t, v in enumerate([4e-10, 4e-10, 5.0])],
    )
    assert (
        History(df, "key", "t", {"mean": Mean("v")})
        .attach()
        .filter("t = 2")
        .first()["mean"]
        == 4e-10
    )


def test_trailing_windows_include_lower_bound_and_exclude_current_second(spark):
    df = frame(spark, "key int, t long", [(1, 0), (1, 10), (1, 10), (1, 11)])
    expected = [(1, 0, 0), (1, 10, 1), (1, 10, 1), (1, 11, 2)]
    assert_same_rows(
        timeline.trailing_count(df, "key", "t", 10, "n").collect(), expected
    )
    assert_same_rows(
        timeline.interval_count(df, df, "key", "t", "t", 10, "n").collect(), expected
    )


def test_asof_join_takes_all_columns_from_same_row(spark, any_way):
    left_df = frame(
        spark,
        "a int, b int, t long",
        [(1, 1, 4), (1, 1, 5), (1, 1, 10**9), (1, 2, 9), (1, None, 9)],
    )
    right_rows = [
        (1, 1, 5, "GB", "x"),
        (1, 1, 5, "US", "w"),
        (1, 1, 6, None, "y"),
        (1, None, 0, "DE", "z"),
    ]
    right_df = frame(
        spark, "a int, b int, at long, country string, note string", right_rows
    )
    joined_df = timeline.asof_join(
        left_df, right_df, ["a", "b"], "t", "at", {"c": "country", "n": "note"}
    )
    expected = [
        (4, None, None),
        (5, "US", "w"),
        (10**9, None, "y"),
        (9, None, None),
        (9, None, None),
    ]
    assert_same_rows(joined_df.drop("a", "b").collect(), expected)


def test_asof_join_can_exclude_the_same_second(spark):
    df = frame(spark, "key int, t long", [(1, 1), (1, 2)])
    joined_df = timeline.asof_join(
        df, df, "key", "t", "t", {"earlier": "t"}, inclusive=False
    )
    assert_same_rows(joined_df.collect(), [(1, 1, None), (1, 2, 1)])


def test_attributes_join_on_key_even_when_timestamp_is_null(spark, any_way):
    rows = generate_random_rows(3, 200)
    names = {"hot": "H", "a": None, "": "blank", None: "nobody", "unused": "U"}
    accounts = EventSource(
        frame(spark, "key string, name string", names.items()),
        None,
        {"name": Attribute("name")},
    )
    enriched_df = History(
        frame(spark, SCHEMA, rows), "key", "t", others=[accounts]
    ).attach()
    assert_same_rows(
        enriched_df.collect(),
        [(*row, None if row[1] is None else names.get(row[1])) for row in rows],
    )


def test_previous_events_are_found_across_blocks(spark):
    df = frame(
        spark,
        "key int, t long, c string",
        [(1, 9, "b"), (1, 9, "a"), (1, 9, "a"), (1, 12, "c"), (1, 16, "d")],
    )
    transitions_df = timeline.with_previous_event(
        df, "key", "t", "c", within=3, block_seconds=10
    )
    assert_same_rows(
        transitions_df.select("previous.c", "c").collect(), [("a", "b"), ("b", "c")]
    )


def test_window_duration_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        Count(seconds=0)


def test_detect_skew_finds_hot_keys_and_timestamps_including_null_key(spark):
    df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key", "id"
    )
    df = df.withColumn("t", when(col("key") == -1, 7).otherwise(col("id")))
    skew = detect_skew(df, "key", "t")
    assert_same_rows(
        df.filter(skew.keys).select("key").distinct().collect(), [(-1,), (None,)]
    )
    assert_same_rows(
        df.filter(skew.moments).select("key", "t").distinct().collect(), [(-1, 7)]
    )
    assert detect_skew(df.filter("key >= 0"), "key", "t") == (None, None)
