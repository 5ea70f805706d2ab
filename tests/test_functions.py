"""Test the column expression helpers."""

import string
import sys
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from riskframe.functions import text, times, values
from tests.support import frame, settings


def evaluate(spark, expression, inputs, data_type="string"):
    return [
        row[0]
        for row in frame(spark, f"x {data_type}", [(x,) for x in inputs])
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("ansi", [True, False])
def test_epoch_seconds_are_utc_and_rounded_down(spark, zone, ansi):
    expected = {
        "2026-01-01 00:00:00": 1767225600,
        "2026-01-01T00:00:00.999": 1767225600,
        "2026-01-01 00:01": 1767225660,
        "2026-01-01": 1767225600,
        # This time falls in New York's daylight saving time gap.
        "2026-03-08 02:30:00": 1772937000,
        "1969-12-31 23:59:59.5": -1,
        "9999-12-31 23:59:59.999999": 253402300799,
    }
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        assert evaluate(spark, times.epoch_seconds("x"), expected) == list(
            expected.values()
        )


@pytest.mark.parametrize("parse", [times.epoch_seconds, times.parse_timestamp])
def test_invalid_or_timezone_aware_timestamps_parse_to_null(spark, parse):
    invalid_inputs = [
        None,
        "",
        "2026",
        "2026-03",
        "2026-02-30 00:00:00",
        "2026-03-14 24:00:01",
        "14/03/2026 09:30:05",
    ]
    invalid_inputs += [
        "2026-03-14 09:30:05+02:00",
        "2026-03-14 09:30:05 or so",
        "2026-03-14 09:30:05\n",
    ]
    invalid_inputs += [
        "2026-03-14 09:30:5Z",
        " 2026-3-14 09:30:05",
        "2026-03-14 09:30:5 ",
        "2026-03-14T",
    ]
    assert evaluate(spark, parse("x"), invalid_inputs) == [None] * len(invalid_inputs)


def test_parse_timestamp_optionally_rejects_date_only_input(spark):
    assert evaluate(spark, times.parse_timestamp("x"), ["2026-03-14"]) == [
        datetime(2026, 3, 14)
    ]
    assert evaluate(
        spark, times.parse_timestamp("x", bare_date=False), ["2026-03-14"]
    ) == [None]


def test_parse_timestamp_preserves_fractional_seconds(spark):
    assert evaluate(spark, times.parse_timestamp("x"), ["2026-03-14T09:30:05.25"]) == [
        datetime(2026, 3, 14, 9, 30, 5, 250_000)
    ]


def test_extracts_date_and_hour_from_epoch_seconds(spark):
    epochs = [-1, 0, 86399, 86400, None]
    expected_dates = ["1969-12-31", "1970-01-01", "1970-01-01", "1970-01-02", None]
    assert evaluate(spark, times.date_string("x"), epochs, "long") == expected_dates
    assert evaluate(spark, times.hour_of_day("x"), epochs, "long") == [
        23,
        0,
        23,
        0,
        None,
    ]


def test_night_flag_supports_ranges_spanning_midnight(spark):
    hours = [0, 5, 6, 21, 22, None]
    assert evaluate(spark, times.night_flag("x"), hours, "int") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]
    assert evaluate(spark, times.night_flag("x", 22, 5), hours, "int") == [
        True,
        False,
        False,
        False,
        True,
        None,
    ]


def test_latest_birth_year(spark):
    assert evaluate(spark, times.latest_birth_year(date(2026, 7, 1), 13), [""]) == [
        2013
    ]
    assert evaluate(spark, times.latest_birth_year(None, 13), [""]) == [
        datetime.now(UTC).year - 13
    ]


def test_to_epoch_seconds_converts_dates_and_datetimes():
    assert (
        times.to_epoch_seconds(date(1970, 1, 2))
        == times.to_epoch_seconds(datetime(1970, 1, 2))
        == 86400
    )
    assert (
        times.to_epoch_seconds(
            datetime(1970, 1, 2, tzinfo=timezone(timedelta(hours=1)))
        )
        == 82800
    )


def test_ip_country(spark):
    addresses = ["GB.1.2", "na.1", "::1", ".1", None]
    assert evaluate(spark, values.ip_country("x"), addresses) == [
        "GB",
        "na",
        "::1",
        "",
        None,
    ]


def test_null_safe_mismatch(spark):
    assert evaluate(
        spark, values.null_safe_mismatch("x", lit("GB")), ["GB", "gb", None]
    ) == [False, True, True]
    assert evaluate(spark, values.null_safe_mismatch("x", lit(None)), ["GB", None]) == [
        True,
        False,
    ]


def test_nan_to_null(spark):
    assert evaluate(
        spark, values.nan_to_null("x"), [float("nan"), None, 0.0], "double"
    ) == [None, None, 0.0]


def test_near_threshold_flag_includes_lower_bound_and_excludes_upper_bound(spark):
    amounts = [899.99, 900.0, 999.99, 1000.0, None]
    assert evaluate(
        spark, values.near_threshold_flag("x", 1000), amounts, "double"
    ) == [False, True, True, False, None]


def test_null_safe_isin_matches_null_only_when_listed(spark):
    assert evaluate(spark, values.null_safe_isin("x", ["a"]), ["a", "b", None]) == [
        True,
        False,
        False,
    ]
    assert evaluate(spark, values.null_safe_isin("x", [None]), ["a", None]) == [
        False,
        True,
    ]


def test_binarize_label_requires_exact_match(spark):
    assert evaluate(
        spark, text.binarize_label("x"), ["spam", "Spam", "spam ", None]
    ) == [True, False, False, False]


def test_normalize_text_removes_only_ascii_punctuation(spark):
    inputs = [string.punctuation, " WIN £5,\tÇa - ¿No?", None]
    assert evaluate(spark, text.normalize_text("x"), inputs) == [
        "",
        " win £5\tça  ¿no",
        None,
    ]


def test_split_on_space_preserves_empty_tokens_and_tabs(spark):
    assert evaluate(spark, text.split_on_space("x"), ["a  b\tc ", "", None]) == [
        ["a", "", "b\tc", ""],
        [""],
        [],
    ]


def test_split_on_whitespace_matches_python_split(spark):
    unicode_text = "x".join(chr(code_point) for code_point in range(0xD800)) + chr(
        sys.maxunicode
    )
    tokens = evaluate(spark, text.split_on_whitespace("x"), [unicode_text, " ", None])
    assert tokens == [unicode_text.split(), [], []]
