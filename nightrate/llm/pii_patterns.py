"""PII detection patterns: strict base patterns, high-recall candidate generators, and candidate features.

The regular expressions use possessive quantifiers and lookbehinds so that a very long run of letters or digits is
not rescanned from every position and cannot overflow the regex engine's stack.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightrate.llm import spans
from nightrate.llm.arrays import array_sum
from nightrate.llm.spans import Pattern


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(char: Column, index: Column) -> Column:
        weighted = (F.ascii(char) - ord("0")) * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    return (
        array_sum(
            F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit)
        )
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _has_valid_octets(value: Column) -> Column:
    octets = F.regexp_extract_all(value, F.lit("[0-9]+"), 0)
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_ip_address(value: Column) -> Column:
    is_ipv6 = value.contains("::") | (F.regexp_count(value, F.lit(":")) == 7)
    return F.when(value.contains(":"), is_ipv6).otherwise(_has_valid_octets(value))


# Matches of these patterns are always reported.
BASE_PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Pattern("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_valid_octets),
    Pattern(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: F.length(_extract_digits(value)).between(14, 19)
        & _passes_luhn(value),
    ),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)


class CandidateGenerator(NamedTuple):
    """Candidate pattern for one PII kind. `cue` matches preceding keywords; `valid` checks the checksum or format."""

    kind: str
    regex: str
    cue: str
    valid: Callable[[Column], Column]


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[\[(]at[\])] ?| at | @ )[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[A-Za-z][\w-]{1,62}+){1,8}",
        "e-?mail|mail|contact|write|reach",
        lambda value: value.rlike(r"[\[(@]|dot (?:com|org|net|edu)$"),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7})(?!\w)",
        "ip|ipv6|address|client|host|login",
        _is_ip_address,
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)(?![0-9])",
        "card|visa|mastercard|amex|karte|carte|tarjeta",
        lambda value: value.rlike("^[2-6]") & _passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:0[0-9](?:[ .-][0-9]{2}){4}"
        r"|(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4})(?![0-9])",
        "phone|tel|telefon|téléphone|teléfono|call|mobile|cell|fax",
        lambda value: value.rlike(
            r"^(?:[+(]|0[0-9]+[ .-]|[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}$)"
        ),
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        "ssn|social security|taxpayer|national id",
        lambda value: value.rlike("^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
    ),
    CandidateGenerator(
        "bank_account",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        "iban|account|konto|compte|cuenta",
        _passes_mod_97,
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
        "born|birth|birthday|dob|geboren|naissance|nacimiento",
        lambda value: F.lit(False),
    ),
)

KINDS = [generator.kind for generator in CANDIDATE_GENERATORS]

# Keywords before a number, and units after it, that indicate it is not PII.
_NON_PII_CUE_PATTERN = "order|invoice|serial|sku|isbn|version|build|tracking|part|ticket|total|published|available"
_UNIT_PATTERN = r"(?i)^ ?(?:usd|eur|bytes|kg|km|ms|units|views)\b"


def find_base_spans(text: Column) -> Column:
    """Return the spans that match the base patterns."""

    def find_pattern_spans(pattern: Pattern) -> Column:
        return F.transform(
            spans.find_matches(text, pattern),
            lambda match: spans.make_span(match, pattern.kind, KINDS, base=True),
        )

    email, *numeric = map(find_pattern_spans, BASE_PATTERNS)
    return F.concat(
        _search_with_prefilter(text.contains("@"), email),
        _search_with_prefilter(text.rlike("[0-9]"), *numeric),
    )


def candidates(text: Column) -> Column:
    """Return all PII candidates, each a `span` with its `features`. Candidates of different kinds may overlap."""

    def generate_candidates(generator: CandidateGenerator) -> Column:
        def build_candidate(match: Column) -> Column:
            span = spans.make_span(match, generator.kind, KINDS, base=False)
            return F.struct(
                span.alias("span"),
                _extract_features(generator, match).alias("features"),
            )

        return F.transform(
            spans.find_matches(text, Pattern(generator.kind, generator.regex)),
            build_candidate,
        )

    # An obfuscated email address may have no '@' and an IPv6 address no digit, so these searches skip the prefilter.
    email, ip, *numeric = map(generate_candidates, CANDIDATE_GENERATORS)
    return F.concat(email, ip, _search_with_prefilter(text.rlike("[0-9]"), *numeric))


def _search_with_prefilter(prefilter: Column, *searches: Column) -> Column:
    """Concatenate the search results, skipping texts that fail `prefilter`, a necessary condition for any match."""
    return F.when(prefilter, F.concat(*searches)).otherwise(F.array())


def _extract_features(generator: CandidateGenerator, match: Column) -> Column:
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def is_preceded_by(cue_pattern: str) -> Column:
        return before.rlike(rf"(?iu)\b(?:{cue_pattern})\b[^0-9\n]{{0,16}}$")

    features = [
        F.lit(KINDS.index(generator.kind)),
        generator.valid(value),
        F.length(value),
        F.length(_extract_digits(value)),
        F.regexp_count(value, F.lit(r"\W")),
        is_preceded_by(generator.cue),
        is_preceded_by(_NON_PII_CUE_PATTERN),
        after.rlike(_UNIT_PATTERN) | before.rlike(r"[$€£#]\z"),
        before.rlike(r"\w[./_-]?\z") | after.rlike(r"^[./_-]?\w"),
    ]
    return F.array(*[feature.cast("double") for feature in features])
