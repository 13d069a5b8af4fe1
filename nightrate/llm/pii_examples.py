"""Synthetic sentences with labelled PII and hard negatives, for training a span model when no labels exist.

In the format templates, `#` is any digit, `N` a digit from 2 to 9, `%` a hexadecimal digit, `~` a short word, and `=` a
check digit that makes a card or account number valid. All values are randomly generated, not taken from real people.
"""

import re
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nightrate.llm.frames import create_literal_df


class _ExampleSpec(NamedTuple):
    """Formats that are PII by default (`evident`) or only after a context cue (`ambiguous`), and the cues (`leads`)."""

    evident: tuple[str, ...]
    ambiguous: tuple[str, ...]
    leads: tuple[str, ...]


_EXAMPLE_SPECS = {
    "email": _ExampleSpec(
        (
            "~ [at] ~ [dot] com",
            "~.~(at)~.org",
            "~ at ~ dot com",
            "~## @ ~.net",
            "~ (at) ~ (dot) ~ (dot) de",
        ),
        ("~ at ~.com", "~ at ~ dot ~", "~ at ~.~"),
        ("email", "e-mail:", "write to", "contact"),
    ),
    "ip": _ExampleSpec(
        (
            "1##[.]##[.]1##[.]#",
            "##.1##.##.1##",
            "2001:db8::%%%%:%%%",
            "2001:db8:%%%%:%%:%%%%:%%%%:%%%:%%%%",
        ),
        (),
        ("IP", "client address", "login from"),
    ),
    "card": _ExampleSpec(
        (
            "4##############=",
            "5###.####.####.###=",
            "4### #### #### ###=",
            "37## ###### ####=",
            "4###########=",
        ),
        (
            "################",
            "####-####-####-####",
            "1############",
            "##################",
        ),
        ("card", "card number", "Visa", "tarjeta"),
    ),
    "phone": _ExampleSpec(
        (
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "+1 (N##) N##-####",
            "+## ## #### ####",
            "0# ## ## ## ##",
        ),
        ("N#########", "N## ### ###", "N## ### ####", "0##########"),
        ("phone", "Tel.", "call me on", "mobile:", "fax"),
    ),
    "national_id": _ExampleSpec(
        ("1##-N#-N###", "5##-N#-N###"),
        ("#########", "### ## ####"),
        ("SSN", "social security no."),
    ),
    "bank_account": _ExampleSpec(
        (
            "DE== #### #### #### #### ##",
            "ES==####################",
            "GB== TEST #### #### #### ##",
        ),
        ("AB##############", "XK## #### ####"),
        ("IBAN", "account", "Konto"),
    ),
    "birth_date": _ExampleSpec(
        (),
        ("1#/0N/19##", "19##-0N-2#", "N.N.200#"),
        ("born on", "date of birth:", "DOB", "geboren am"),
    ),
}

_NON_PII_FORMATS = (
    "1#:3#:4#",
    "%%:%%:%%:%%:%%:%%",
    "N.9##.7##.###",
    "N.##########",
    "~_##########",
    "~/#########/~",
)
_NON_PII_PREFIXES = (
    "order",
    "invoice no.",
    "serial number",
    "SKU",
    "ISBN",
    "version",
    "tracking",
    "ticket",
    "available",
)
_UNITS = ("USD", "bytes", "views", "km")
_FILLER_WORDS = (
    "the",
    "and",
    "of",
    "with",
    "river",
    "note",
    "und",
    "der",
    "les",
    "avec",
    "que",
    "para",
    "so.",
    "then,",
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 4_000, seed: int = 1
) -> DataFrame:
    """Return synthetic sentences in `text`, with their PII labelled in `spans` (`kind`, `start`, `end`)."""
    rng = Random(seed)
    rows = [_generate_example(rng) for _ in range(n_examples)]
    return create_literal_df(
        spark, rows, "text string, spans array<struct<kind string, start int, end int>>"
    )


def _generate_example(rng: Random) -> tuple[str, list[dict]]:
    kind, spec = rng.choice(list(_EXAMPLE_SPECS.items()))
    template = rng.choice(
        _NON_PII_FORMATS if rng.random() < 0.1 else spec.evident + spec.ambiguous
    )
    context_type = rng.choice(["announced", "plain", "plain", "explained"])
    cue = unit = ""
    if context_type == "announced" and template not in _NON_PII_FORMATS:
        cue = rng.choice(spec.leads)
    elif (
        context_type == "explained"
        and template not in spec.evident
        and rng.random() < 0.5
    ):
        cue, unit = rng.choice(spec.leads), rng.choice(_UNITS)
    elif context_type == "explained":
        cue = rng.choice(_NON_PII_PREFIXES)

    # A plain digit sequence can pass a checksum by chance, so non-PII context overrides its format.
    is_overridden = context_type == "explained" and re.fullmatch("[0-9#N=-]+", template)
    is_pii = (template in spec.evident and not is_overridden) or (
        template in spec.ambiguous and context_type == "announced"
    )
    prefix = "".join(
        f"{word} "
        for word in [*rng.choices(_FILLER_WORDS, k=rng.randrange(5)), cue]
        if word
    )
    suffix = "".join(
        f" {word}"
        for word in [unit, *rng.choices(_FILLER_WORDS, k=rng.randrange(4))]
        if word
    )
    value = _fill_format(template, rng)
    span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return prefix + value + suffix, [span] if is_pii else []


def _fill_format(template: str, rng: Random) -> str:
    choices = {
        "#": "0123456789",
        "N": "23456789",
        "%": "0123456789abcdef",
        "~": ("kim", "lane", "orbit", "example"),
    }
    value = "".join(rng.choice(choices.get(char, char)) for char in template)
    if "==" in value:
        iban_digits = "".join(
            str(int(char, 36)) for char in value[4:].replace(" ", "") + value[:2] + "00"
        )
        return value.replace("==", f"{98 - int(iban_digits) % 97:02d}")
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return value.replace("=", str(-luhn_sum % 10))
