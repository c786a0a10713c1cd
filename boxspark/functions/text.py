"""Cleaning and normalization of names and other free text."""

import sys
import unicodedata
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters matched by \s in Spark's regular expressions.
WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def fold_name(name: Column | str) -> Column:
    """Normalize a name into a key that matches across spelling variants.

    Strips accents (Unicode NFKD), drops remaining non-ASCII characters, normalizes whitespace and
    converts to uppercase. Null becomes an empty string. Spark has no Unicode normalization, so
    this uses a lookup table. The more expensive steps run only for names that need them.
    """
    name = F.coalesce(name, F.lit(""))
    char_map = {
        char: replacement
        for char, replacement in _build_ascii_mapping().items()
        if len(replacement) == 1
    }
    unaccented = F.translate(name, "".join(char_map), "".join(char_map.values()))
    normalized = let(
        F.when(_is_ascii(name), name).otherwise(unaccented),
        lambda text: F.when(_is_normalized(text), text).otherwise(
            _normalize_to_ascii(text)
        ),
    )
    return F.upper(F.trim(normalized))


def folds_to_nothing(name: Column | str) -> Column:
    """Check if ``fold_name`` would be empty. Usually short-circuits on the first character."""
    name = F.coalesce(name, F.lit(""))
    visible_chars = "".join(
        char
        for char, replacement in _build_ascii_mapping().items()
        if replacement.strip()
    )
    has_visible_char = F.translate(name, visible_chars, "x" * len(visible_chars)).rlike(
        r"[\p{ASCII}&&\S]"
    )
    return ~(F.ascii(name).between(ord("!"), ord("~")) | has_visible_char)


def strip_bytes_literal(text: Column) -> Column:
    """Convert ``b'ANA'`` to ``ANA``. Season files store player names as bytes literals."""
    return F.regexp_replace(text, r"""\Ab['"]|['"]\z""", "")


def strip_list_literal(text: Column) -> Column:
    """Convert ``['CLUB']`` to ``CLUB``. Season files store team names as one-item list literals."""
    return F.regexp_replace(text, r"\A\['|'\]\z", "")


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def _is_normalized(text: Column) -> Column:
    condition = _is_ascii(text) & ~text.contains("  ")
    for char in WHITE_SPACE.lstrip(" "):
        condition &= ~text.contains(char)
    return condition


def _normalize_to_ascii(text: Column) -> Column:
    """Expand ligatures and fractions, drop other non-ASCII characters and collapse whitespace."""
    entries = [
        f"{char}\t{replacement}"
        for char, replacement in _build_ascii_mapping().items()
        if len(replacement) > 1
    ]
    expansion_map = F.str_to_map(F.lit("\n".join(entries)), F.lit("\n"), F.lit("\t"))
    segments = F.transform(
        F.regexp_extract_all(text, F.lit(r"\p{ASCII}+|\P{ASCII}"), 0),
        lambda segment: F.when(F.ascii(segment) < 128, segment).otherwise(
            expansion_map[segment]
        ),
    )
    return F.regexp_replace(F.array_join(segments, ""), r"\s+", " ")


@cache
def _build_ascii_mapping() -> dict[str, str]:
    """Map each non-ASCII character to the ASCII part of its NFKD decomposition, if it has one."""
    chars = filter(unicodedata.decomposition, map(chr, range(128, sys.maxunicode + 1)))
    replacements = {
        char: unicodedata.normalize("NFKD", char).encode("ascii", "ignore").decode()
        for char in chars
    }
    return {
        char: replacement for char, replacement in replacements.items() if replacement
    }
