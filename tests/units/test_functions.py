"""Tests for column expressions, using hand-picked and random synthetic inputs."""

from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql.functions import array_prepend, col, transform

from areal.functions import csv_text, dates, exact, text
from areal.functions.json_text import parse_strict_json_array
from areal.functions.splits import train_test_split
from tests.support import plain_jobs as plain


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, settings, request):
    """Return a helper that asserts `{input: expected}` cases, with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, cases, input_type="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"given {input_type}")
        results = [row[0] for row in df.select(column_fn("given")).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_parses_only_finite_decimal_numbers(check):
    valid_cases = {"1": 1, " -2.5\t\n": -2.5, "+.5": 0.5, "7.": 7, "1E-2": 0.01}
    invalid_inputs = [
        None,
        "",
        ".",
        "nan",
        "inf",
        "1e999",
        "1,200",
        "$5",
        "1f",
        "0x1p3",
        "1 2",
        "١",
        "\x001",
    ]
    check(text.number, valid_cases | dict.fromkeys(invalid_inputs))


def test_cleans_codes(check):
    check(
        text.cleaned_code,
        {
            " 21.0\n": "21",
            "021": "021",
            "2.00": "2.00",
            "NaN": "NaN",
            "nan": None,
            "\t": None,
        },
    )


def test_is_yes_accepts_only_y(check):
    check(
        text.is_yes,
        {"Y": True, " y\t": True, "YES": False, "N": False, "": False, None: False},
    )


def test_normalizes_names_and_headers(check):
    check(
        text.folded_name, {"Mt. St-Clair's_2": "mtstclairs2", "É é–x": "Éé–x", "--": ""}
    )
    check(
        text.header_key,
        {" Report No.": "reportno", "X_Coord (°)": "x_coord", "İD": "id"},
    )


def test_parses_reported_dates(check):
    valid_cases = {
        "2024-01-15": date(2024, 1, 15),
        "2024-02-29T10:00": date(2024, 2, 29),
        "8/20/2024 12:00:00 AM": date(2024, 8, 20),
        "08/2/2024 01:59:59 pm": date(2024, 8, 2),
        "01/15/2024": date(2024, 1, 15),
    }
    invalid_inputs = [
        None,
        "",
        "2024-13-01",
        "2023-02-29",
        "0000-01-01",
        "1/15/2024",
        "01/15/2024\n",
    ]
    invalid_inputs += [
        " 2024-01-15",
        "8/20/2024 13:00:00 PM",
        "8/20/2024 12:60:00 AM",
        "15/01/2024",
    ]
    check(dates.reported_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_parses_hour_of_day(check):
    check(
        dates.hour_of_day,
        {"00:00": 0, "23:59:59": 23, "24:00": None, "7:30": None, "07:30 ": None},
    )


def test_weeks_start_on_sunday(check):
    sunday = date(2023, 12, 31)
    check(dates.week_start, {sunday: sunday, date(2024, 1, 6): sunday}, "date")


def test_utc_date_ignores_the_session_time_zone(check, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(2025, 3, 1, 23, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    check(
        dates.utc_date,
        {timestamp: timestamp.date() for timestamp in timestamps},
        "timestamp",
    )


def test_strict_json_parser_accepts_only_a_single_complete_array(check):
    invalid_inputs = [
        None,
        "",
        "null",
        '["a"]',
        '[["a"]',
        '[["a"]] x',
        '[["a"]],[]',
        '[["a"],null]',
        "[['a']]",
    ]
    invalid_inputs += ['[["a"],["b"]],null] error', '[["a"]],null,[]]', '[["a"]]]']
    cases = {' [["a", null], []]\n': [["a", None], []], "[]": []} | dict.fromkeys(
        invalid_inputs
    )
    check(lambda body: parse_strict_json_array(body, "array<string>"), cases)


def test_train_test_split_is_determined_by_name_hash(check):
    names = ["", "É", *(f"place {i}" for i in range(300))]
    check(train_test_split, {name: plain.assign_split(name) for name in names})


def test_ratios_round_half_away_from_zero(check):
    def round_ratio(num, denom):
        return float((Decimal(num) / denom).quantize(Decimal("0.01"), ROUND_HALF_UP))

    cases = {
        (num, denom): round_ratio(num, denom)
        for num in range(-210, 210)
        for denom in (3, 8, 200)
    }
    check(
        lambda pair: exact.rounded_ratio(f"{pair}.top", f"{pair}.bottom", 2),
        cases | {(1, 0): None, (None, 1): None},
        "struct<top: bigint, bottom: bigint>",
    )


@pytest.mark.parametrize(
    ("values", "mean", "total"),
    [
        ([1.0, 1.01], 1.01, 2.01),
        ([-0.1, -0.2, 0.285, None], -0.01, -0.02),
        ([None], None, None),
        ([1e300, 3e300], 2e300, 4e300),
        ([9e14, 9e14], 9e14, 1.8e15),
        ([1e25, 100.25, -1e25], 33.42, 100.25),
    ],
)
def test_means_and_sums_are_exact_and_do_not_overflow(spark, values, mean, total):
    df = spark.createDataFrame([(value,) for value in values], "v double")
    assert df.agg(exact.rounded_mean("v", 2), exact.rounded_sum("v", 2)).first() == (
        mean,
        total,
    )


@pytest.mark.parametrize(
    ("values", "total"),
    [([1e25, 100.25, -1e25], 100.25), ([1e-13, 3e-13], 4e-13), ([0.1, 0.2], 0.3)],
)
def test_exact_sum_preserves_precision_across_magnitudes(spark, values, total):
    df = spark.createDataFrame([(value,) for value in values], "v double")
    assert df.agg(exact.exact_sum("v")).first() == (total,)


def parse_csv_files(spark, bodies):
    df = spark.createDataFrame([(body,) for body in bodies], "body binary")
    records = transform(
        csv_text.extract_data_records("text"), lambda record: csv_text.fields(record)
    )
    return (
        df.withColumn("text", csv_text.decode_utf8("body"))
        .withColumn("header", csv_text.header("text"))
        .select(
            csv_text.is_well_formed("text", "header"),
            array_prepend(records, col("header")),
            csv_text.count_data_records("text"),
            csv_text.has_data_record("text"),
        )
        .collect()
    )


def test_csv_parsing_matches_standard_library_on_random_text(spark):
    rng = Random(1)
    tokens = [
        b"a",
        b"a",
        b" ",
        b",",
        b'"',
        b'"',
        b"\n",
        b"\r\n",
        b"\\",
        b"\xc3\xa9",
        b"\xed\xa0",
        b"\xf0\x9f",
    ]
    prefixes = [b"", b"a,b,c\n", b"\xef\xbb\xbf"]
    bodies = [
        rng.choice(prefixes) + b"".join(rng.choices(tokens, k=rng.randrange(16)))
        for _ in range(4000)
    ]
    for body, parsed in zip(bodies, parse_csv_files(spark, bodies), strict=True):
        well_formed, records, count, has_data = parsed
        expected = plain.parse_csv_records(body)
        assert well_formed == (expected is not None), body
        if expected is not None:
            assert (count, has_data) == (len(expected[1:]), bool(expected[1:])), body
            assert records == (expected or [[""]]), body


def test_large_csv_files_and_fields_do_not_cause_stack_overflow(spark):
    body = b'a,b\n1,"' + b'x""\n' * 200_000 + b'"\n' + b"2,\r3\r\n" * 100_000
    [(well_formed, records, count, _)] = parse_csv_files(spark, [body])
    assert well_formed and count == 100_001
    assert records[1] == ["1", 'x"\n' * 200_000] and records[-1] == ["2", "\r3"]
