"""Sanitize header fields into safe column names."""

import string
from collections.abc import Iterable
from itertools import count

# Meaningful header characters, which are replaced rather than stripped.
_CHAR_REPLACEMENTS = str.maketrans({" ": "_", "-": "_", "/": "_", "&": "and"})

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def clean_name(raw: str) -> str:
    """Sanitize a header field to letters, digits and underscores: 'Fees & taxes' becomes 'Fees_and_taxes'."""
    return "".join(filter(_is_name_character, raw.translate(_CHAR_REPLACEMENTS)))


def _is_name_character(char: str) -> bool:
    return char == "_" or char.isalpha() or char.isdecimal()


def name_key(raw: str) -> str:
    """Normalize a name for matching by sanitizing it and lowercasing ASCII letters."""
    return clean_name(raw).translate(_ASCII_LOWER)


def make_unique_names(header: Iterable[str]) -> list[str]:
    """Sanitize all header fields. Duplicate names get the first unused suffix, starting at `_2`."""
    names = [clean_name(raw) or "column" for raw in header]
    used_names = {name.lower() for name in names}
    seen = set()
    for index, name in enumerate(names):
        if name.lower() in seen:
            names[index] = next(
                f"{name}_{n}"
                for n in count(2)
                if f"{name}_{n}".lower() not in used_names
            )
            used_names.add(names[index].lower())
        seen.add(name.lower())
    return names


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"
