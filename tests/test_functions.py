import json
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reachmill.errors import SettingsError
from reachmill.functions import codes, rates, text, times
from reachmill.functions.json_lists import is_json_value, parse_id_list
from reachmill.period import MONTH_ENV_VAR, Month
from reachmill.plans import transactions
from tests.support import at, rows, table


def check(spark, data_type, expression, cases):
    """Assert that an expression on ``value`` gives each case's expected result, using one query."""
    df = table(spark, f"position int, value {data_type}", enumerate(cases))
    results = dict(df.select("position", expression).collect())
    assert {value: results[position] for position, value in enumerate(cases)} == cases


def test_parse_id_list(spark):
    # The malformed lists are synthetic test data.
    check(
        spark,
        "string",
        parse_id_list("value"),
        {
            '["a",\n"b", "a"]': ["a", "b", "a"],
            '[1, -2, 1.0, 1e3, true, null, ["x"], {"k": 1, "k": 2}]': ["1", "-2"],
            '["true", "1.0", "", " s ", "q\\"\\u00e9"]': [
                "true",
                "1.0",
                "",
                " s ",
                'q"é',
            ],
            "[123456789012345678901234567890]": ["123456789012345678901234567890"],
            '"[1]"': ["[1]"],
            ' "a"\t': ["a"],
            "12": ["12"],
            "[]": [],
            "null": [],
            '{"id": "a"}': [],
            "": [],
            None: [],
            " ": [" "],
            "\n": ["\n"],
            "abc": ["abc"],
            "['a']": ["['a']"],
            '["a",]': ['["a",]'],
            "[NaN]": ["[NaN]"],
            '["a"]\n x': ['["a"]\n x'],
            '["a"],"end"]': ['["a"],"end"]'],
            '["a", "b': ['["a", "b'],
        },
    )


def test_long_id_list_is_not_truncated(spark):
    ids = [f'tx\\"{number}' for number in range(50_000)]
    check(spark, "string", F.size(parse_id_list("value")), {json.dumps(ids): len(ids)})


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_json_validation_matches_python(spark, random):
    tokens = [
        "[",
        "]",
        "]",
        ",",
        '"a"',
        '"',
        "\\",
        "1",
        "0",
        "-",
        " ",
        "null",
        "{",
        "}",
        ":",
        "'",
    ]

    def is_valid(candidate):
        try:
            json.loads(candidate)
        except ValueError:
            return False
        return True

    candidates = [
        "".join(random.choices(tokens, k=random.randint(0, 5))) for _ in range(3000)
    ]
    check(
        spark,
        "string",
        is_json_value("value"),
        {value: is_valid(value) for value in candidates},
    )


def test_transaction_lists_accept_array_and_numeric_columns(spark):
    array_df = spark.sql("SELECT 1 AS campaign_id, array(7, NULL, 8) AS transaction_id")
    numeric_df = spark.sql("SELECT 1 AS campaign_id, 7 AS transaction_id")
    assert rows(transactions.listed(array_df)) == [(1, "7"), (1, "8")]
    assert rows(transactions.listed(numeric_df)) == [(1, "7")]


def test_text_cleaning(spark):
    whitespace_cases = {"\t\u00a0 a b\u2003\n": "a b", " \u3000": "", None: None}
    check(spark, "string", text.strip_whitespace("value"), whitespace_cases)
    suffix_cases = {
        "x_final_final": "x_final",
        "x_FINAL": "x_FINAL",
        "x_final\n": "x_final\n",
    }
    check(spark, "string", text.remove_suffix("value", "_final"), suffix_cases)


def test_try_parse_long(spark):
    valid_cases = {
        "12": 12,
        "12.0": 12,
        " -3 ": -3,
        "9007199254740993": 9007199254740993,
    }
    invalid_cases = dict.fromkeys(["", "x", "12.5", "1" * 30, None])
    check(spark, "string", text.try_parse_long("value"), valid_cases | invalid_cases)


def test_try_parse_timestamp(spark):
    valid_cases = {
        "2024-03-10 02:30:00": at("2024-03-10 02:30"),
        "2024-06-01": at("2024-06-01"),
    }
    invalid_cases = dict.fromkeys(
        ["not found", "2024", "2024-13-01", "2024-06-01T00:00:00Z", None]
    )
    check(
        spark, "string", times.try_parse_timestamp("value"), valid_cases | invalid_cases
    )


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    gap_timestamp = "2024-03-10 02:30:00.75"
    check(
        spark,
        "timestamp_ntz",
        times.time_of_day("value"),
        {gap_timestamp: "02:30:00", None: None},
    )
    check(
        spark,
        "timestamp_ntz",
        times.hour_start("value"),
        {gap_timestamp: at("2024-03-10 02:00")},
    )
    seconds = times.exact_seconds(times.midnight(date(2024, 3, 10)), "value")
    check(spark, "timestamp_ntz", seconds, {gap_timestamp: 9000.75})
    local_cases = {
        "2024-03-09 21:00": at("2024-03-10 02:30"),
        "2024-06-30 18:30": at("2024-07-01"),
    }
    check(spark, "timestamp_ntz", times.to_local("value", 330), local_cases)


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    hour = timedelta(hours=1)
    bucket_offset = times.time_bucket("value", hour) - times.time_bucket(
        times.midnight(date(1970, 1, 1)), hour
    )
    cases = {
        "1969-12-31 23:59:59.9": -1,
        "1970-01-01 00:59:59.9": 0,
        "1970-01-01 01:00": 1,
    }
    check(spark, "timestamp_ntz", bucket_offset, cases)


def test_months_apart_ignores_days(spark):
    month_diff = times.months_apart("value", times.midnight(date(2024, 6, 1)))
    check(
        spark,
        "timestamp_ntz",
        month_diff,
        {"2024-04-30": 2, "2023-06-30": 12, "2024-07-01": -1},
    )


def test_unknown_codes_pass_through(spark):
    decoded = codes.decode("value", codes.CRM_STATUSES)
    check(
        spark,
        "bigint",
        decoded,
        {2: "in-Progress", 6: "6", 2**32: "4294967296", None: None},
    )
    check(
        spark,
        "string",
        codes.status_priority("value"),
        {"Sent": 2, "Rejected": 1, "9": 0},
    )


def test_percent_matches_numpy(spark):
    cases = {
        numerator: float(np.around(numerator / 800 * 100, 2))
        for numerator in range(1000)
    }
    check(spark, "bigint", rates.percent("value", F.lit(800)), cases)
    assert cases[25] == 3.12


def test_wilson_interval(spark):
    df = table(spark, "hits bigint, trials bigint", [(0, 10), (5, 10), (10, 10)])
    no_hits, half_hits, all_hits = rows(
        df.select(*rates.wilson_interval("hits", "trials"))
    )
    assert no_hits[0] == 0 and all_hits[1] == 1
    assert half_hits == pytest.approx((0.23659, 0.76341), abs=1e-5)


def test_month_bounds_and_labels(monkeypatch):
    december = Month.parse("2023-12")
    assert december.bounds == (date(2023, 12, 1), date(2024, 1, 1))
    assert (december.label, december.run_date) == ("December 2023", date(2024, 1, 2))
    assert [str(month) for month in december.through(Month(2024, 1))] == [
        "2023-12",
        "2024-01",
    ]
    monkeypatch.setenv(MONTH_ENV_VAR, "2021-03")
    assert Month.parse(None) == Month(2021, 3)
    monkeypatch.delenv(MONTH_ENV_VAR)
    assert Month.parse(None).end == date.today().replace(day=1)


@pytest.mark.parametrize("month", ["2024-13", "2024-6", "June", "2024-06-01", ""])
def test_rejects_malformed_months(month):
    with pytest.raises(SettingsError, match="YYYY-MM"):
        Month.parse(month)
