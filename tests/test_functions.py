"""Tests for the shared column expressions."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavebook.functions.codes import code_key, key_number
from wavebook.functions.constants import literal_column
from wavebook.functions.numbers import category, number_as_text, percent_of_count
from wavebook.functions.questionnaire import interview_date
from wavebook.session import local_frame


def assert_function_results(spark, column_fn, data_type, cases):
    df = local_frame(spark, [(value,) for value, _ in cases], f"`odd.name` {data_type}")
    actual = [row[0] for row in df.select(column_fn("odd.name")).collect()]
    assert actual == [expected for _, expected in cases]


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_code_key_truncates_numbers_to_integers(any_mode):
    cases = [(2.9, "2"), (-2.9, "-2"), (-0.5, "0"), (9e18, "9" + "0" * 18)]
    cases += [
        (value, str(int(value))) for value in (2.0**63, -1e39, 1.7976931348623157e308)
    ]
    blank_cases = [(value, "BLANK") for value in (None, math.nan, math.inf, -math.inf)]
    assert_function_results(any_mode, code_key, "double", cases + blank_cases)


def test_code_key_parses_only_finite_numeric_strings(any_mode):
    cases = [
        ("01", "1"),
        (" 12\n", "12"),
        ("8.0", "8"),
        ("1e1", "10"),
        ("+.5", "0"),
        ("-4.", "-4"),
    ]
    blank_cases = [
        (text, "BLANK")
        for text in (None, "", "1d", "0x1", "nan", "Infinity", "1e999", "1 2")
    ]
    assert_function_results(any_mode, code_key, "string", cases + blank_cases)


def test_key_number_accepts_only_canonical_integers(any_mode):
    invalid_cases = [
        (code, None) for code in ("01", " 1", "+1", "-0", "1\n", "1-5", "9" * 30)
    ]
    assert_function_results(
        any_mode, key_number, "string", [("0", 0), ("-87", -87), *invalid_cases]
    )


def test_category_accepts_only_integers_in_range(any_mode):
    invalid_cases = [(value, None) for value in (0.0, 2.5, 7.0, 1e30, math.nan, None)]
    assert_function_results(
        any_mode,
        lambda name: category(name, 1, 6),
        "double",
        [(6.0, 6), *invalid_cases],
    )


def test_number_as_text_formats_integral_floats_exactly(any_mode):
    integral_floats = [
        float(np.float32(value)) for value in (41, -0.0, 2009000012, -1e19, 1e31, 9e37)
    ]
    cases = [(value, str(int(value))) for value in integral_floats]
    assert_function_results(
        any_mode, number_as_text, "float", [*cases, (2.5, "2.5"), (None, None)]
    )


def test_percent_of_count_rounds_half_up(spark):
    counts_df = local_frame(
        spark, [(1, 16), (23, 80), (1, 3), (0, 0)], "part bigint, whole bigint"
    )
    actual = counts_df.select(percent_of_count("part", "whole")).collect()
    assert [row[0] for row in actual] == [6.3, 28.8, 33.3, None]


def test_interview_date_parses_only_valid_dates(any_mode):
    date_strings = [
        "02292020",
        "123191",
        "02292021",
        "13012020",
        "0229202",
        "02292020\n",
        None,
    ]
    dates_df = local_frame(any_mode, [(text,) for text in date_strings], "idate string")
    expected = [datetime.date(2020, 2, 29), datetime.date(1991, 12, 31), *[None] * 5]
    assert [row[0] for row in dates_df.select(interview_date()).collect()] == expected


def test_literal_column_preserves_sql_special_characters(spark):
    strings = ["it's", "\\'", "a\\", "${spark.master}", '"', "-- /* é 😀 \n", "", None]
    assert (
        spark.range(1).select(literal_column(strings, "array<string>")).first()[0]
        == strings
    )
    assert (
        spark.range(1).select(F.size(literal_column({}, "map<string, int>"))).first()[0]
        == 0
    )
