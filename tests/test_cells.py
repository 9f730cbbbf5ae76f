"""Test parsing of amounts, dates and boolean flags. The malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.cells import (
    differs,
    is_invalid,
    parse_amount,
    parse_date,
    parse_flag,
)
from tallyhouse.functions.numbers import round_score
from tallyhouse.functions.text import WHITE_SPACE
from tests.support import evaluate_expression, settings


def assert_expression_results(spark, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, list(cases), expression))) == cases
    )


def test_parse_amount(spark):
    valid = {
        "-12.5": "-12.50",
        "$1,234.50": "1234.50",
        "($45.00)": "-45.00",
        "(-5)": "-5.00",
        "\xa0( $+5 )\n": "-5.00",
        "1e3": "1000.00",
        ".5": "0.50",
        "2.675": "2.68",
        "-0.005": "-0.01",
        "9999999999999999.994": "9999999999999999.99",
        "0e99": "0.00",
        "1e-999999999": "0.00",
    }
    unparseable = [
        None,
        "",
        " ",
        "abc",
        "NaN",
        "Infinity",
        "1d",
        "--1",
        "(- 5)",
        "$(5)",
        "()",
        "٣",
        "\x015",
        "1e2147483647",
    ]
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        [*unparseable, "9999999999999999.995"]
    )
    assert_expression_results(spark, parse_amount("text"), cases)


def reference_parse_amount(text):
    text = text.strip(WHITE_SPACE)
    is_parenthesized = text.startswith("(") and text.endswith(")")
    number = re.sub("[$,]", "", text[1:-1] if is_parenthesized else text).strip(
        WHITE_SPACE
    )
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", number)
        or abs(float(number)) >= 1e16
    ):
        return None
    value = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return -abs(value) if is_parenthesized else value


def test_parse_amount_matches_reference_on_random_input(spark):
    rng = random.Random(0)
    samples = [
        "".join(rng.choices("01590159..-+e$, \t()", k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    texts = samples + [f"({sample})" for sample in samples]
    assert_expression_results(
        spark,
        parse_amount("text"),
        {text: reference_parse_amount(text) for text in texts},
    )


def test_parse_date(spark):
    format_cases = dict.fromkeys(
        ["2024-01-02", "2024-1-2", "1/2/2024", "01/02/24", "\t1/2/24\xa0"],
        date(2024, 1, 2),
    )
    two_digit_years = {
        "1/2/68": date(2068, 1, 2),
        "1/2/69": date(1969, 1, 2),
        "2/29/00": date(2000, 2, 29),
    }
    unparseable = [
        None,
        "",
        "2024-02-30",
        "2024",
        "2024-01",
        "2024-01-02T00:00",
        "2024-01-02 x",
        "24-1-2",
        "1/2/024",
        "0000-01-01",
    ]
    assert_expression_results(
        spark,
        parse_date("text"),
        format_cases
        | two_digit_years
        | {"0224-3-4": date(224, 3, 4)}
        | dict.fromkeys(unparseable),
    )


def reference_parse_date(text):
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%m/%d/%y"):
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    return None


def test_parse_date_matches_reference_on_random_input(spark):
    rng = random.Random(0)
    parts = [
        "0",
        "1",
        "02",
        "12",
        "13",
        "29",
        "31",
        "68",
        "69",
        "002",
        "1900",
        "2024",
        "12024",
    ]
    texts = [
        rng.choice("-/").join(rng.choices(parts, k=rng.choice([2, 3, 3, 3, 4])))
        for _ in range(4000)
    ]
    assert_expression_results(
        spark, parse_date("text"), {text: reference_parse_date(text) for text in texts}
    )


def test_parse_flag(spark):
    cases = dict.fromkeys(["True", "TRUE", " y ", "YES", "1"], True) | dict.fromkeys(
        ["False", "n", "No\n", "0"], False
    )
    assert_expression_results(
        spark,
        parse_flag("text"),
        cases | dict.fromkeys([None, "", "t", "f", "2", "on"]),
    )


def test_blank_is_not_invalid(spark):
    assert_expression_results(
        spark,
        is_invalid("amount", "text"),
        {None: False, " \t": False, "5": False, "five": True},
    )


def test_parsing_does_not_depend_on_ansi_mode(spark):
    with settings(spark, {"spark.sql.ansi.enabled": False}):
        assert_expression_results(
            spark,
            parse_amount("text"),
            {"(1)": Decimal("-1.00"), "1e16": None, "1d": None},
        )
        assert_expression_results(
            spark, parse_date("text"), {"1/2/24": date(2024, 1, 2), "2024-02-30": None}
        )


def test_differs_ignores_formatting_changes(spark):
    assert_expression_results(
        spark,
        differs("txn_date", "text", F.lit("2024-01-02")),
        {"1/2/24": False, "2/1/24": True, None: True},
    )
    assert_expression_results(
        spark,
        differs("tags", "text", F.lit("a,b")),
        {" a ,, b,": False, "b,a": True, "A,b": True},
    )
    assert_expression_results(
        spark, differs("notes", "text", F.lit(" ")), {None: False, "": False, "x": True}
    )


def test_round_score_rounds_half_even_despite_floating_point_error(spark):
    cases = {"2.675": 2.68, "2.665": 2.66, "2.6650000001": 2.66, "2.665001": 2.67}
    assert_expression_results(
        spark, round_score(F.col("text").cast("double"), 2), cases
    )
