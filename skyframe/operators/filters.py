"""Field filters, projections and the typed values they compare against.

A filter is ``field``, ``field__op`` = value text, as users write them in query
strings and pipeline requests. Filters are ANDed. A null column value never
matches (not even ``ne``); NaN equals NaN and sorts above every number, which
is Spark's own comparison rule. Text compares by code point.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.functions.parsing import TRUE_WORDS
from skyframe.functions.text import like_literal

log = logging.getLogger(__name__)

COMPARE_OPS = ["eq", "ne", "gt", "gte", "lt", "lte"]
TEXT_OPS = ["contains", "startswith", "endswith"]
ALL_OPS = COMPARE_OPS + TEXT_OPS + ["in"]


@dataclass(frozen=True)
class FieldFilter:
    field: str
    op: str
    value: str

    @property
    def key(self) -> str:
        return self.field if self.op == "eq" else f"{self.field}__{self.op}"


def parse_key(key: str) -> tuple[str, str]:
    """Split ``field__op`` into (field, op); a bare field means ``eq``."""
    if "__" in key:
        field, op = key.rsplit("__", 1)
        return field, op
    return key, "eq"


def parse_filters(params: dict[str, str]) -> list[FieldFilter]:
    return [FieldFilter(*parse_key(k), v) for k, v in params.items()]


class BadFilterValue(ValueError):
    """A filter value that cannot be read as its column's type."""


def _python_number(text: str) -> float:
    try:
        return float(text)
    except ValueError as exc:
        raise BadFilterValue(f"{text!r} is not a number") from exc


def typed_value(dtype: T.DataType, text: str):
    """Read ``text`` as a value of ``dtype`` (the value a filter compares with)."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _python_number(text)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        try:
            return int(text)
        except ValueError as exc:
            raise BadFilterValue(f"{text!r} is not a whole number") from exc
    if isinstance(dtype, T.BooleanType):
        return text.lower() in TRUE_WORDS
    return text


def _literal(dtype: T.DataType, text: str) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return F.lit(text).try_cast(dtype)
    return F.lit(typed_value(dtype, text)).cast(dtype)


def _compare(col: Column, op: str, value: Column) -> Column:
    return {
        "eq": lambda: col == value,
        "ne": lambda: col != value,
        "gt": lambda: col > value,
        "gte": lambda: col >= value,
        "lt": lambda: col < value,
        "lte": lambda: col <= value,
    }[op]()


def _text_match(col: Column, op: str, value: str) -> Column:
    body = like_literal(value)
    pattern = {"contains": f"%{body}%", "startswith": f"{body}%", "endswith": f"%{body}"}[op]
    return col.cast("string").ilike(pattern)


def condition(schema: T.StructType, flt: FieldFilter, df: DataFrame | None = None) -> Column | None:
    """The predicate of one filter, or None for an unknown field or operator.

    Raises :class:`BadFilterValue` when the value cannot take the column's type.
    """
    if flt.field not in schema.fieldNames() or flt.op not in ALL_OPS:
        return None
    dtype = schema[flt.field].dataType
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return None
    col = df[flt.field] if df is not None else F.col(flt.field)
    if flt.op in COMPARE_OPS:
        return _compare(col, flt.op, _literal(dtype, flt.value))
    if flt.op in TEXT_OPS:
        return _text_match(col, flt.op, flt.value)
    items = [_literal(dtype, item) for item in flt.value.split(",")]
    return col.isin(*items)


def apply_filters(
    df: DataFrame,
    filters: list[FieldFilter],
    exclude: tuple[str, ...] = (),
    strict: bool = False,
) -> DataFrame:
    """AND every known filter onto ``df``; unknown fields or operators are skipped.

    ``exclude`` names fields that may not be filtered (surrogate keys). With
    ``strict`` an unknown filter raises instead of being skipped with a warning.
    """
    for flt in filters:
        cond = None if flt.field in exclude else condition(df.schema, flt, df)
        if cond is None:
            if strict:
                raise ValueError(f"unknown filter {flt.key!r}")
            log.warning("skipping unknown filter %s", flt.key)
            continue
        df = df.filter(cond)
    return df


def select_fields(df: DataFrame, fields: str | list[str] | None) -> DataFrame:
    """Keep the named columns in the order asked; unknown names are dropped.

    If no name is valid, every column is kept.
    """
    names = fields.split(",") if isinstance(fields, str) else list(fields or [])
    keep = [n for n in names if n in df.columns]
    return df.select(*keep) if keep else df


# ---------------------------------------------------------------------------
# Filters carried as data: one array of (field, op, value) per row.
# ---------------------------------------------------------------------------

def filters_from_map(params: Column) -> Column:
    """Array of (field, op, value) structs from a map of ``field__op`` keys."""
    def to_struct(entry: Column) -> Column:
        key = entry["key"]
        has_op = F.instr(key, "__") > 0
        # the greedy first group splits at the last "__"
        field = F.when(has_op, F.regexp_extract(key, r"^(.*)__(.*)$", 1)).otherwise(key)
        op = F.when(has_op, F.regexp_extract(key, r"^(.*)__(.*)$", 2)).otherwise(F.lit("eq"))
        return F.struct(field.alias("field"), op.alias("op"), entry["value"].alias("value"))

    return F.transform(F.map_entries(params), to_struct)
