"""Tests for parsing numeric values from text cells."""

import re
from itertools import product
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from nightrate.functions import cells
from nightrate.functions.missing import is_empty_text
from nightrate.session import create_small_dataframe
from tests.support.compare import assert_same_rows

PARSER_CASES = {
    cells.amount: {
        "$1,250.00": 1250.0,
        "$85.00 per night": 85.0,
        "12.": 12.0,
        "$.5": 0.5,
        "1.2,5": 1.2,
    },
    cells.first_number: {"$1,250.00": 1.0, "$150.00": 150.0, "1250": 1250.0},
    cells.percentage: {
        "95%": 95.0,
        "12.5%": 12.5,
        "1,000%": 0.0,
        "100% of 3%": 100.0,
        "1.2.3%": 2.3,
    },
    cells.baths: {
        "1.5 shared baths": 1.5,
        "0 baths": 0.0,
        "1-2 baths": 2.0,
        "1,5 baths": 5.0,
    },
    cells.baths_with_half: {
        "Half-bath": 0.5,
        "Shared HALF-BATH": 0.5,
        "2 half-baths": 2.0,
    },
    cells.number: {
        " 3\t": 3.0,
        "+.5": 0.5,
        "1E2": 100.0,
        "1e999": inf,
        "-INF": -inf,
        "+infinity": inf,
        " nAn": nan,
    },
    cells.identifier: {
        "9007199254740993": 2**53 + 1,
        " -7 ": -7,
        "+007": 7,
        "-9223372036854775808": -(2**63),
    },
    cells.flag: {"t": True, "f": False},
}
UNREADABLE = {
    cells.amount: ["US$9", "-7", " $8", ".", "$", "$,", "NaN", "$１２０"],
    cells.first_number: ["abc 5", "$,5", "."],
    cells.percentage: ["N/A", "90 %", "95", "x% 5%"],
    cells.baths: ["Half-bath", "Shared half-bath", "1bath", "about 2 baths"],
    cells.baths_with_half: ["half bath", "1bath"],
    cells.number: [
        " ",
        "NA",
        "two",
        "1,125",
        "２",
        "3+",
        "1e",
        "-NaN",
        "5\x01",
        "\x015",
        "\xa05",
        "1_000",
    ],
    cells.identifier: ["9223372036854775808", "7.0", "1e3", "７"],
    cells.flag: ["T", " t", "true", "1"],
}


def read(spark, parser, texts):
    return create_small_dataframe(
        spark, [(text,) for text in texts], "cell string"
    ).select("cell", parser(F.col("cell")))


@pytest.mark.parametrize("reader", PARSER_CASES)
def test_parses_valid_values_and_returns_null_for_invalid(spark, reader):
    expected = PARSER_CASES[reader] | dict.fromkeys([None, "", *UNREADABLE[reader]])
    assert_same_rows(read(spark, reader, expected), expected.items(), tolerance=0)


def generate_short_strings(alphabet):
    return [
        "".join(chars)
        for length in range(6)
        for chars in product(alphabet, repeat=length)
    ]


def test_percentage_parses_longest_number_before_first_percent_sign(spark):
    def reference_parse(text):
        prefix, sign, _ = text.partition("%")
        suffixes = (prefix[start:] for start in range(len(prefix)))
        return next(
            (
                float(suffix)
                for suffix in suffixes
                if sign and re.fullmatch(r"\d+\.?\d*|\.\d+", suffix)
            ),
            None,
        )

    texts = generate_short_strings("12.%x")
    assert_same_rows(
        read(spark, cells.percentage, texts),
        zip(texts, map(reference_parse, texts)),
        tolerance=0,
    )


def test_number_parsing_matches_python_float(spark):
    def reference_parse(text):
        try:
            return float(text)
        except ValueError:
            return None

    texts = generate_short_strings("07.e- ")
    assert_same_rows(
        read(spark, cells.number, texts),
        zip(texts, map(reference_parse, texts)),
        tolerance=0,
    )


def test_long_digit_strings_do_not_cause_catastrophic_backtracking(spark):
    for parser in (cells.percentage, cells.baths, cells.number, cells.identifier):
        assert read(spark, parser, ["-" + "1" * 500_000 + "x"]).first()[1] is None


def test_is_empty_text(spark):
    expected = dict.fromkeys([None, "", "NaN", "\tnan "], True) | dict.fromkeys(
        [" ", "NA", "null", "nano"], False
    )
    assert_same_rows(read(spark, is_empty_text, expected), expected.items())
