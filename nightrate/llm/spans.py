"""Find, format and redact text spans with SQL functions. Offsets are zero-based code points, with exclusive ends."""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightrate.llm.arrays import count_where, let, prefix_scan

_CONTEXT_CHARS = 32
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


class Pattern(NamedTuple):
    """A span kind with its regex and an optional validator for the matched text."""

    kind: str
    regex: str
    accepts: Callable[[Column], Column] | None = None


def find_matches(text: Column, pattern: Pattern) -> Column:
    """Return the leftmost non-overlapping matches that pass validation. Rejected matches are not rescanned.

    Each match has `start`, `end`, `value`, and `before` and `after` context that stops at adjacent matches.
    Offsets are cumulative sums of match and gap lengths, which avoids scanning the text once per match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            operator.add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        match_structs = let(
            F.split(text, pattern.regex), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, match_structs).otherwise(F.array())

    matches = let(
        F.regexp_extract_all(text, F.lit(pattern.regex), 0), build_matches_or_empty
    )
    return (
        F.filter(matches, lambda match: pattern.accepts(match["value"]))
        if pattern.accepts
        else matches
    )


def make_span(match: Column, kind: str, kinds: Sequence[str], base: bool) -> Column:
    """Convert a match to a span struct that sorts by start offset, then by the index of its kind in `kinds`."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(kinds.index(kind)).alias("kind_no"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        F.lit(base).alias("base"),
    )


def drop_nested_spans(spans: Column) -> Column:
    """Return the sorted outermost spans. For identical ranges, prefer a base span, then the first listed kind."""

    def add_sort_key(span: Column) -> Column:
        return F.struct(span["start"], -span["end"], ~span["base"], span.alias("span"))

    def keep_outermost(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            running_max_ends,
            lambda ends: F.filter(
                sorted_spans,
                lambda span, i: (i == 0) | (span["end"] > F.get(ends, i - 1)),
            ),
        )

    return let(F.sort_array(F.transform(spans, add_sort_key))["span"], keep_outermost)


def merge_spans(base: Column, extended: Column) -> Column:
    """Return a sorted array of all base spans plus the extended spans that are not nested in another span."""
    return F.sort_array(
        F.concat(
            base,
            F.filter(
                drop_nested_spans(F.concat(base, extended)), lambda span: ~span["base"]
            ),
        )
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each outermost span with its kind in brackets, such as `[EMAIL]`."""

    def redact(sorted_spans: Column, encoded: Column) -> Column:
        # UTF-32 is fixed-width and can be sliced by offset; UTF-8 would need a scan from the start for every slice.
        def slice_text(start: Column, end: Column) -> Column:
            content = F.substring(
                encoded, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), content), "UTF-32")

        def render_gap_and_marker(span: Column, i: Column) -> Column:
            gap = slice_text(
                F.coalesce(F.get(sorted_spans, i - 1)["end"], F.lit(0)), span["start"]
            )
            return F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))

        tail = slice_text(F.element_at(sorted_spans, -1)["end"], F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_gap_and_marker), ""), tail
        )

    utf32 = F.encode(text, "UTF-32")
    redacted = let(
        drop_nested_spans(spans),
        lambda sorted_spans: let(utf32, lambda encoded: redact(sorted_spans, encoded)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def report_columns(spans: Column, base_patterns: Sequence[Pattern]) -> list[Column]:
    """Return base span counts by kind, a digest of the base spans, and a list of all spans, without exposing text."""
    base_spans = F.filter(spans, lambda span: span["base"])

    def count_kind(kind: str) -> Column:
        return count_where(base_spans, lambda span: span["kind"] == kind).alias(
            f"n_{kind}"
        )

    counts = [count_kind(pattern.kind) for pattern in base_patterns]
    return [
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
