"""Text helpers for file names, LIKE patterns and header keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in an exported file name; every other character becomes '_'.
_UNSAFE_NAME_CHARS = r"(?U)[^\w.\-]"


def safe_file_part(text: Column) -> Column:
    """Replace every character that is not a Unicode letter, digit, '_', '.' or '-' by '_'."""
    return F.regexp_replace(text, _UNSAFE_NAME_CHARS, "_")


def like_literal(value: str) -> str:
    """A LIKE pattern body where '%' and '_' stay wildcards and a backslash matches itself."""
    return value.replace("\\", "\\\\")


def wall_clock(when) -> Column:
    """A TIMESTAMP_NTZ literal holding the wall-clock time of a naive ``datetime``.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(when.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
