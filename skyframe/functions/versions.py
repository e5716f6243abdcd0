"""Catalogue version numbers: ``major.minor.patch`` compared as numbers.

Text filters and sorts on ``version`` compare text (so 0.10.0 < 0.9.0); only
choosing the latest version and numbering the next one compare numerically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid version: three non-negative integers joined by dots.
VERSION_PATTERN = r"^[0-9]+\.[0-9]+\.[0-9]+$"
# Version given to the first commit of a catalogue name.
FIRST_VERSION = "0.1.0"


def is_valid_version(version: Column) -> Column:
    return version.isNotNull() & version.rlike(VERSION_PATTERN)


def version_key(version: Column) -> Column:
    """Struct (major, minor, patch) of decimals for a valid version, else null.

    Structs compare field by field, so ``max`` of the key is the numerically
    highest version.
    """
    parts = F.split(version, r"\.")
    def num(i: int) -> Column:
        return F.get(parts, i).try_cast("decimal(38,0)")

    return F.when(
        is_valid_version(version),
        F.struct(num(0).alias("major"), num(1).alias("minor"), num(2).alias("patch")),
    )


def format_version(major: Column, minor: Column, patch: Column) -> Column:
    return F.concat_ws(".", major.cast("string"), minor.cast("string"), patch.cast("string"))


def bump_minor(key: Column, steps: Column | int = 1) -> Column:
    """Version text with the minor number raised by ``steps``, major and patch kept."""
    steps = steps if isinstance(steps, Column) else F.lit(steps)
    return format_version(key["major"], key["minor"] + steps, key["patch"])
