"""Test column expressions on edge-case values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.samples import INF, NAN
from tillwatch.functions import decisions, draws, numbers, times
from tillwatch.runtime import small_table


def assert_maps(spark, column_fn, data_type: str, cases: dict):
    df = small_table(spark, zip(cases), f"value {data_type}")
    results = [
        result for (result,) in collect_rows(df.select(column_fn(F.col("value"))))
    ]
    assert dict(zip(cases, results)) == cases


def test_parse_utc_accepts_only_complete_valid_timestamps(spark):
    valid_cases = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T00:00:00.5Z": datetime(2025, 1, 1, 0, 0, 0, 500_000),
        "2025-01-01T03:00:00+05:30": datetime(2024, 12, 31, 21, 30),
    }
    invalid_inputs = [
        None,
        "2025-01-01",
        "2025-02-29T00:00:00Z",
        "2025-01-01T24:00:00",
        "2025-01-01T00:00:00Z\n",
        " 2025-01-01T00:00:00Z",
        "2025-01-01T00:00:00.1234567Z",
        "2025-01-01T00:00:00+0100",
    ]
    assert_maps(
        spark, times.parse_utc, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_local_time_follows_daylight_saving(spark):
    def format_paris_time(text):
        local_ts = times.to_local_ntz(
            times.parse_utc(text),
            times.country_timezone(F.lit("FR"), times.COUNTRY_ZONES),
        )
        parts = times.local_time_parts(local_ts)
        return F.concat_ws(
            " ", parts["day_name"], parts["local_time"], parts["is_night"]
        )

    cases = {
        "2025-03-09T01:30:00Z": "Sunday 2025-03-09 02:30:00 1",
        "2025-03-30T00:59:59.999Z": "Sunday 2025-03-30 01:59:59 1",
        "2025-03-30T01:00:00Z": "Sunday 2025-03-30 03:00:00 1",
        "2025-03-30T04:00:00Z": "Sunday 2025-03-30 06:00:00 0",
        "2025-03-30T22:00:00Z": "Monday 2025-03-31 00:00:00 1",
        "never": "0",
    }
    assert_maps(spark, format_paris_time, "string", cases)


def test_window_duration_parsing():
    assert times.window_micros("24h") == times.window_micros("1D") == 86_400_000_000
    for duration in ("", "h", "0h", "3 days", "1y"):
        with pytest.raises(ValueError):
            times.window_micros(duration)


def test_integers_are_parsed_without_precision_loss(spark):
    valid_cases = {
        "7": 7,
        " +7 ": 7,
        "7.": 7,
        "7.00": 7,
        "0.7e1": 7,
        "700e-2": 7,
        "1e3": 1000,
        "-0.0": 0,
    }
    long_ids = {
        "9007199254740993.0": 9007199254740993,
        "-9223372036854775808": -(2**63),
    }
    invalid_inputs = [
        "",
        ".",
        "7.5",
        "1.00000000000000000001",
        "9223372036854775808",
        "1e999",
        "1 2",
        "nan",
        "٣",
    ]
    assert_maps(
        spark,
        numbers.parse_whole,
        "string",
        valid_cases | long_ids | dict.fromkeys(invalid_inputs),
    )


def test_parse_decimal_accepts_only_finite_decimal_strings(spark):
    valid_cases = {"1e0": 1.0, " -.5 ": -0.5, "12.": 12.0}
    invalid_inputs = [None, "", "12,50", "inf", "NaN", "1e999", "1d", "0x10", "\t1"]
    assert_maps(
        spark,
        numbers.parse_decimal,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_null_and_non_finite_values_become_zero(spark):
    assert_maps(
        spark,
        numbers.zero_non_finite,
        "double",
        {None: 0, NAN: 0, INF: 0, -INF: 0, -2.5: -2.5},
    )


def test_score_equal_to_threshold_is_flagged(spark):
    def format_decision(score):
        return decisions.decision_text(decisions.apply_threshold(score, 0.3))

    assert_maps(
        spark, format_decision, "double", {0.3: "FRAUDE", 0.29999: "OK", None: None}
    )


def test_random_fractions_are_uniform_and_independent_across_salts(spark):
    rand_a, rand_b = (draws.random_fraction(F.col("id"), salt, 1) for salt in "ab")
    minimum, mean, maximum, correlation = (
        spark.range(20_000)
        .agg(F.min(rand_a), F.avg(rand_a), F.max(rand_a), F.corr(rand_a, rand_b))
        .first()
    )
    assert 0 <= minimum < 0.01 and 0.99 < maximum < 1
    assert abs(mean - 0.5) < 0.01 and abs(correlation) < 0.03
