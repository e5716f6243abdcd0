"""Lenient reading of text values, as users type them into files and requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with single underscores between them, as a decimal literal allows.
_DIGITS = r"[0-9](?:_?[0-9])*"
# A decimal literal with optional sign, fraction and exponent, or nan/inf/infinity.
NUMBER_PATTERN = (
    r"^[+-]?(?:(?:" + _DIGITS + r"(?:\.(?:" + _DIGITS + r")?)?|\." + _DIGITS + r")"
    r"(?:[eE][+-]?" + _DIGITS + r")?|(?i:nan|inf|infinity))$"
)
# Text a boolean field reads as true (compared lower-cased).
TRUE_WORDS = ["true", "1", "yes"]
# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def to_number(text: Column) -> Column:
    """A double if the whole text (white space around allowed) is a decimal literal, else null."""
    s = strip_space(text)
    plain = F.regexp_replace(s, "_", "")
    unsigned = F.lower(F.regexp_replace(plain, r"^[+-]", ""))
    value = F.when(unsigned == "nan", F.lit(float("nan"))).otherwise(plain.try_cast("double"))
    return F.when(s.rlike(NUMBER_PATTERN), value)


def to_truth(text: Column) -> Column:
    """True for 'true', '1' or 'yes' in any case, false for other text, null for null."""
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(F.lower(text).isin(TRUE_WORDS))


def to_spectral_index(text: Column) -> Column:
    """Spectral coefficients from text.

    Blank gives null; ``[a,b,,,]`` gives one element per comma-separated item,
    unreadable or empty items null (so ``[]`` is ``[null]``); a bare number
    gives a one-element list; other text gives null.
    """
    s = strip_space(text)
    bracketed = s.startswith("[") & s.endswith("]") & (F.length(s) >= 2)
    inner = F.substring(s, 2, F.length(s) - 2)
    items = F.transform(F.split(inner, ",", -1), lambda x: to_number(x))
    bare = to_number(s)
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("array<double>"))
        .when(bracketed, items)
        .when(bare.isNotNull(), F.array(bare))
    )


def to_long(text: Column) -> Column:
    """A whole number from text (white space around allowed), else null."""
    s = strip_space(text)
    return F.when(s.rlike(r"^[+-]?[0-9](?:_?[0-9])*$"), F.regexp_replace(s, "_", "").try_cast("long"))
