"""Text expressions: payload trimming, the single-space splitter and integer text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points U+0000 to U+0020: the characters a JVM String.trim() removes from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# An optionally signed run of decimal digits; leading zeros allowed.
_INT_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8 text (null stays null)."""
    return _col(c).cast("string")


def trim_controls(c: Column | str) -> Column:
    """Strip every character up to U+0020 (space, tab, CR, LF, other controls) from both ends.

    Spark's plain ``trim`` removes spaces only, so the trim set is given explicitly.
    """
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def split_spaces(c: Column | str) -> Column:
    """Split on U+0020 the way a JVM ``String.split(" ")`` does.

    Leading and inner empty tokens are kept, trailing empty tokens are dropped, an empty
    string gives one empty token and a string of spaces only gives none. Tabs and every
    other character stay inside the tokens. Spark's ``split`` alone would keep trailing
    empties, hence the right-trim of spaces first.
    """
    c = _col(c)
    kept = F.rtrim(c)  # rtrim removes U+0020 only
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(kept == "", F.array().cast("array<string>"))
        .otherwise(F.split(kept, " ", -1))
    )


def is_blank_payload(trimmed: Column) -> Column:
    """A trimmed payload that carries nothing: empty, or the literal ``null``."""
    return (trimmed == "") | (trimmed == "null")


def int32_text(c: Column | str) -> Column:
    """Text of an optionally signed whole number within 32 bits as INT, else null."""
    c = _col(c)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def bad_int32_text(c: Column | str) -> Column:
    """True when a value is present and non-empty but not a 32-bit whole number."""
    c = _col(c)
    return c.isNotNull() & (c != "") & int32_text(c).isNull()
