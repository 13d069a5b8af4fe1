"""Tests for normalizing header fields into column names."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightrate.functions.names import clean_name, name_key, make_unique_names


@pytest.mark.parametrize(
    ("raw", "clean"),
    [
        ("Fees & taxes", "Fees_and_taxes"),
        ("a-b/c", "a_b_c"),
        (" price*", "_price"),
        ("é(x).1", "éx1"),
        ("?", ""),
    ],
)
def test_clean_name(raw, clean):
    assert clean_name(raw) == clean


def test_name_matching_is_case_insensitive_for_ascii_only():
    assert name_key("Minimum Nights") == name_key("minimum-nights")
    assert name_key("É") != name_key("é")


def test_duplicate_names_get_unique_suffix():
    assert make_unique_names(["a b", "A-B", "a_b_2", "?"]) == [
        "a_b",
        "A_B_3",
        "a_b_2",
        "column",
    ]


@given(st.text())
def test_clean_name_is_idempotent(raw):
    assert clean_name(clean_name(raw)) == clean_name(raw)


@given(st.lists(st.text("aA_2 ?", max_size=4)))
def test_generated_names_are_unique_ignoring_case(header):
    assert len({name.lower() for name in make_unique_names(header)}) == len(header)
