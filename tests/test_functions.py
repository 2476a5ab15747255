"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shoptrail.functions import ads, flows, text, times


def assert_maps(spark, column_fn, cases, input_type="string"):
    df = spark.createDataFrame([(value,) for value in cases], f"given {input_type}")
    assert dict(df.select("given", column_fn(F.col("given"))).collect()) == cases


def test_as_integer_accepts_ascii_digits_with_optional_sign_and_spaces(spark):
    valid = {" 7": 7, "007": 7, "+7  ": 7, "-0": 0, str(2**63 - 1): 2**63 - 1}
    invalid = [
        "",
        " ",
        "7.0",
        "1e3",
        "7\n",
        "\t7",
        "٧",
        "- 7",
        "7 7",
        "7L",
        str(2**63),
        None,
    ]
    assert_maps(spark, text.as_integer, valid | dict.fromkeys(invalid))


def test_tokens_drops_only_trailing_empty_strings(spark):
    cases = {
        "1,2,": ["1", "2"],
        "1,,2": ["1", "", "2"],
        ",1": ["", "1"],
        " 1, ": [" 1", " "],
        "1,\n": ["1", "\n"],
        "": [""],
        ",,": [],
        None: None,
    }
    assert_maps(spark, text.tokens, cases)


def test_percentages_round_half_to_even_without_a_leading_zero(spark):
    cases = {
        0.0: ".00%",
        0.005: ".50%",
        1 / 32: "3.12%",
        3 / 32: "9.38%",
        1.0: "100.00%",
        1 - 0.8 - 0.2: "-.00%",
    }
    assert_maps(spark, text.percent, cases, "double")


def test_as_date_requires_exact_format_and_valid_date(spark):
    invalid = [
        "2019-02-29",
        "2019-7-1",
        "2019-07-01 ",
        "2019-07-01\n",
        "2019",
        "0000-01-01",
        "",
    ]
    cases = {"2020-02-29": date(2020, 2, 29), **dict.fromkeys(invalid)}
    assert_maps(spark, times.as_date, cases)


def test_as_time_requires_exact_format_and_valid_timestamp(spark):
    invalid = [
        "2019-07-01",
        "2019-07-01 24:00:00",
        "2019-07-01T01:00:00",
        "2019-07-01 1:00:00",
    ]
    valid = {"2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30)}
    assert_maps(spark, times.as_time, valid | dict.fromkeys(invalid))


def test_epoch_seconds_ignore_session_time_zone(spark):
    cases = {"1969-12-31 23:59:59": -1, "2019-03-10 02:30:00": 1_552_185_000}
    assert_maps(spark, lambda col: times.to_epoch_seconds(times.as_time(col)), cases)
    inverse_cases = {seconds: timestamp for timestamp, seconds in cases.items()}
    assert_maps(
        spark,
        lambda col: times.from_epoch_seconds(col).cast("string"),
        inverse_cases,
        "bigint",
    )


def test_click_day_uses_utc(spark):
    cases = {
        0: "1970-01-01",
        1_553_126_399_999: "2019-03-20",
        1_553_126_400_000: "2019-03-21",
    }
    assert_maps(spark, ads.click_day, cases, "bigint")


def test_reject_reason_returns_first_failed_check(spark):
    cases = {
        None: "null_value",
        "": "too_few_fields",
        "x,a,b,c,": "too_few_fields",
        "x,a,b,c,d": "bad_timestamp",
        "12345678901234,a,b,c,d": "bad_timestamp",
        "1,,,,d": None,
        "1,a,b,c,,extra": None,
    }
    assert_maps(spark, ads.reject_reason, cases)


def test_flow_steps_are_distinct_pairs_of_adjacent_integers(spark):
    cases = {
        "1,2,1,2": [(1, 2), (2, 1)],
        "1, 2,x,4,05": [(1, 2), (4, 5)],
        "1": [],
        ",": [],
        None: None,
    }
    assert_maps(spark, flows.steps_of, cases)


@pytest.mark.parametrize("page", [-1, 0, 2**40])
def test_step_source_extracts_source_page_from_label(spark, page):
    label = flows.step_label(lit(page), lit(-2))
    assert spark.range(1).select(label, flows.step_source(label)).first() == (
        f"{page}->-2",
        page,
    )
