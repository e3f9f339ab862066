"""Text functions for matching place names, as Spark columns.

Four forms of a name are used across the jobs:

- ``fold_key``: the dictionary key. Full lowercase, then Unicode NFKD, then every
  non-ASCII character deleted. Nothing is trimmed.
- ``ascii_title``: how matched names are written. Transliterate to ASCII, then upper-case
  each letter at the start or after a non-letter and lower-case the others.
- ``slugify``: the URL form. Transliterate, lowercase, and turn each space into ``-``.
- ``lookup_key``: the exact-lookup form. Lowercase, drop trailing whitespace.

Spark has no Unicode normalization function, so the two forms that need NFKD
(``fold_key`` and the ASCII transliteration) run as Arrow-batched pandas UDFs over
the standard library's ``unicodedata``. Jobs apply them to distinct values, so each
spelling is folded once. Everything else runs on the JVM inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that NFKD leaves whole and that transliterate to ASCII: letters written as
# ligatures or with strokes, and typographic quotes and dashes.
ASCII_SUBSTITUTES = {
    "ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l", "đ": "d",
    "‘": "'", "’": "'",
    "“": '"', "”": '"',
    "–": "-", "—": "-",
}
_SUBSTITUTE_TABLE = str.maketrans(ASCII_SUBSTITUTES)

# Whitespace as Python's str.isspace() defines it, restricted to ASCII: space, tab,
# line feed, vertical tab, form feed, carriage return and the separators U+001C-U+001F.
ASCII_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F ]"
# All Unicode whitespace in the same sense: the ASCII set, NEL and the Z categories.
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\p{Z}]"


def fold_text(text: str) -> str:
    """Python form of ``fold_key`` for one string."""
    return unicodedata.normalize("NFKD", text.lower()).encode("ascii", "ignore").decode("ascii")


def transliterate_text(text: str) -> str:
    """Python form of the ASCII transliteration for one string."""
    decomposed = unicodedata.normalize("NFKD", text).translate(_SUBSTITUTE_TABLE)
    return decomposed.encode("ascii", "ignore").decode("ascii")


def strip_marks_text(text: str) -> str:
    """NFKD decomposition with the combining marks (accents) dropped; other characters stay."""
    return "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _strip_marks_udf(values: pd.Series) -> pd.Series:
    return values.map(strip_marks_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def _transliterate_udf(values: pd.Series) -> pd.Series:
    return values.map(transliterate_text, na_action="ignore")


def fold_key(col: Column | str) -> Column:
    """Dictionary key: lowercase, NFKD, non-ASCII deleted; no trimming. Null stays null."""
    return _fold_udf(F.col(col) if isinstance(col, str) else col)


def transliterate(col: Column | str) -> Column:
    """ASCII transliteration: NFKD, combining marks dropped, ASCII_SUBSTITUTES applied,
    any other non-ASCII character deleted."""
    return _transliterate_udf(F.col(col) if isinstance(col, str) else col)


def strip_marks(col: Column | str) -> Column:
    """Remove accents: NFKD decomposition without its combining marks."""
    return _strip_marks_udf(F.col(col) if isinstance(col, str) else col)


def title_letters(col: Column | str) -> Column:
    """Upper-case each letter at the start or after a non-letter; lower-case the other letters.

    The text is lowercased and split in front of every letter that follows a non-letter,
    so each piece starts with the letter to capitalize (or, for the first piece, with
    non-letters, which upper-casing leaves alone).
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.lower(c), r"(?<!\p{L})(?=\p{L})")
    titled = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.array_join(titled, ""))


def ascii_title(col: Column | str) -> Column:
    """How matched names are written: transliterated to ASCII, then title-cased by letters."""
    return title_letters(transliterate(col))


def slugify(col: Column | str) -> Column:
    """URL slug: transliterated, lowercased, each single space turned into ``-``."""
    return F.replace(F.lower(transliterate(col)), F.lit(" "), F.lit("-"))


def key_to_slug(col: Column | str) -> Column:
    """Slug of a folded key (already ASCII and lowercase): spaces become ``-``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(" "), F.lit("-"))


def lookup_key(col: Column | str) -> Column:
    """Exact-lookup form: full lowercase, trailing Unicode whitespace removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(c), UNICODE_SPACE_CLASS + r"+\z", "")


def strip_ascii_space(col: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace (folded text holds no other kind)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "^" + ASCII_SPACE_CLASS + "+|" + ASCII_SPACE_CLASS + r"+\z", "")


def has_letter(col: Column | str) -> Column:
    """True when the text holds at least one Unicode letter."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\p{L}")


def is_blank(col: Column | str) -> Column:
    """True for non-empty text made only of whitespace."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.length(c) > 0) & c.rlike("^" + UNICODE_SPACE_CLASS + r"+\z")
