"""Tests for column functions. The malformed numbers, dates and names are synthetic."""

import re
from datetime import date, datetime
from itertools import product

from pyspark.sql import functions as F

from matchmart.functions import dates, numbers, scores, text
from tests.support import make_df


def apply_column_function(spark, function, inputs, dtype="string"):
    df = make_df(spark, f"value {dtype}", [(value,) for value in inputs])
    return dict(df.select("value", function(F.col("value"))).collect())


def assert_maps(spark, function, cases, dtype="string"):
    assert apply_column_function(spark, function, cases, dtype) == cases


def test_clean_int_defaults_invalid_values_to_zero(spark):
    valid = {"7": 7, " 12 ": 12, "+5": 5, "-4": -4, "007": 7, "-2147483648": -(2**31)}
    invalid = [
        None,
        "",
        "  ",
        "abc",
        "3.0",
        "1e2",
        "1,000",
        "2147483648",
        "７",
        "7\n",
        "\t7",
    ]
    assert_maps(spark, numbers.clean_int, valid | dict.fromkeys(invalid, 0))


def test_try_int_matches_reference_regex_on_short_strings(spark):
    texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product("019+-. \t\n\x7fa", repeat=n)
    ]
    cases = {t: int(t) if re.fullmatch(" *[+-]?[0-9]+ *", t) else None for t in texts}
    assert_maps(spark, numbers.try_int, cases)


def test_parse_match_date_accepts_only_valid_dates(spark):
    valid = dict.fromkeys(["3-Aug-2021", "03-AUG-2021", "3-aug-2021"], date(2021, 8, 3))
    invalid = [
        "31-Feb-2022",
        "3-August-2021",
        "3-Aug-21",
        "3-Aug-0000",
        "2021-08-03",
        "",
        None,
    ]
    assert_maps(spark, dates.parse_match_date, valid | dict.fromkeys(invalid))


def test_parse_score_requires_one_or_two_digits_per_side(spark):
    valid = {"2:0": "2:0", "02:01": "2:1", "24:60": "24:60"}
    invalid = ["2-0", "2", "1:1 aet", "100:0", "1:0\n", "", None]
    assert_maps(spark, scores.parse_score, valid | dict.fromkeys(invalid))


def test_weeks_run_from_monday_to_sunday(spark):
    monday = date(2024, 12, 30)
    sunday = date(2025, 1, 5)
    assert_maps(spark, dates.week_start, {monday: monday, sunday: monday}, "date")
    assert_maps(spark, dates.week_end, {monday: sunday, sunday: sunday}, "date")


def test_audit_timestamp_truncates_to_seconds_and_ignores_dst(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 15, 999_999)
    actual = spark.range(1).select(dates.audit_timestamp(dst_gap_time)).first()[0]
    assert actual == dst_gap_time.replace(microsecond=0)


def test_strips_only_one_trailing_carriage_return(spark):
    cases = {"é\r": "é", "a\r\r": "a\r", "a\rb": "a\rb", "\r": "", "": ""}
    assert_maps(spark, text.without_carriage_return, cases)


def test_folded_name_normalizes_spelling_variants(spark):
    spellings = [
        "Ann Ash",
        " ANN  ASH ",
        "Ánn\xa0Ash",
        "Ann-Ash",
        "Ann Ash (on loan) (see no",
    ]
    assert_maps(
        spark, text.folded_name, dict.fromkeys(spellings, "ann ash") | {" ?": None}
    )
