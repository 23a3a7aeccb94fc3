"""Tests for column expressions, using hand-picked inputs."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from lanescope.functions import csv_fields, keys, measures, times
from tests.support import make_df


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, f"place int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("place", function(col("value"))).collect())
    ]


TEXT_CASES = {
    keys.name_key: {
        "Côte d'Ivoire": "c te d ivoire",
        # The same name, mis-encoded on purpose.
        "CÃ´te d'Ivoire": "c te d ivoire",
        "Cobalt Ore (heterogenite)": "cobalt ore heterogenite",
        " Thread/Yarn\N{NO-BREAK SPACE}": "thread yarn",
        "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}É1": "ki 1",
        "?!": "",
        None: "",
    },
    keys.code_key: {
        "0811.90.8095": "081190",
        "8408.20": "840820",
        "02": "02",
        "2513-2530": "251325",
        "50-63": "5063",
        "610910\n": "610910",
        "６１": "",
        "none": "",
        None: "",
    },
    keys.has_digit: {
        "0": True,
        "9z": True,
        "HS 1": True,
        ":": False,
        "/": False,
        "６": False,
        "": False,
        None: None,
    },
    keys.without_leading_zeros: {"040211": "40211", "000000": "0", "400": "400"},
    keys.covering_codes: {
        "071080": ["0", "07", "071", "0710", "07108", "071080"],
        "61": ["6", "61"],
        "": [],
    },
    measures.whole_number_text: {
        "1234567.4": "1,234,567",
        "2.5": "2",
        "3.5": "4",
        "2.501": "3",
        "-0.4": "0",
        "-1234.5": "-1,234",
        "9007199254740993": "9,007,199,254,740,993",
        "abc": "",
        None: "",
    },
    csv_fields.line_body: {
        "\N{BYTE ORDER MARK}a,b\r": "a,b",
        "a\r\r": "a\r",
        "\r": "",
        "": "",
        " a ": " a ",
    },
    csv_fields.split_fields: {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","c""d",e\\': ["a,b", 'c""d', "e\\"],
        ',"",': ["", "", ""],
        '"""", a ': ['""', " a "],
        '"open': None,
        'a"b': None,
        '"a"b': None,
        ' "a"': None,
    },
    csv_fields.field_text: {' a ""b"" ': ' a "b" ', "NA": "NA", "": None},
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = TEXT_CASES[function]
    assert evaluate(spark, function, cases) == list(cases.values())


def test_nan_and_infinity_are_formatted_as_empty_strings(spark):
    assert evaluate(
        spark, measures.whole_number_text, [float("nan"), float("inf"), 0.5], "double"
    ) == ["", "", "0"]


def test_usd_conversion_is_exact(spark):
    def parse_usd(text):
        return measures.to_usd(text.cast(measures.AMOUNT_TYPE))

    assert evaluate(spark, parse_usd, ["1.001", "999999999999999.999", None]) == [
        1001,
        10**18 - 1,
        None,
    ]


def test_split_fields_handles_many_escaped_quotes(spark):
    field = 'a""' * 200_000
    assert evaluate(spark, csv_fields.split_fields, [f'"{field}",1']) == [[field, "1"]]


def test_dates_are_utc_in_any_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 1, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc),
    ]
    assert evaluate(spark, times.utc_date, timestamps, "timestamp") == [
        date(2025, 3, 1),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, times.utc_month, timestamps, "timestamp") == [
        date(2025, 3, 1),
        date(1969, 12, 1),
    ]
