"""Sorting, distributed numbering, top-k and paging on made-up rows with nulls, NaN and ties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from skyframe.operators.filters import FieldFilter, apply_filters, select_fields

ROWS = [(i, None if i % 7 == 0 else (float("nan") if i % 11 == 0 else float(i % 5)), float(i % 3))
        for i in range(1, 301)]


def _df(spark):
    return spark.createDataFrame(ROWS, "id long, flux double, pa double").repartition(9)


def _key(r):
    flux = r[1]
    # descending flux with nulls first and NaN above every number, then pa ascending, then id
    rank = (0, 0) if flux is None else (1, 0) if math.isnan(flux) else (2, -flux)
    return (rank, r[2], r[0])


def test_filters_nulls_nan_and_fields(spark):
    df = _df(spark)
    ne = apply_filters(df, [FieldFilter("flux", "ne", "1")]).collect()
    assert all(r.flux is not None for r in ne)
    assert any(math.isnan(r.flux) for r in ne)
    gt = apply_filters(df, [FieldFilter("flux", "gt", "3")]).collect()
    assert {r.flux if not math.isnan(r.flux) else "nan" for r in gt} == {4.0, "nan"}
    assert apply_filters(df, [FieldFilter("flux", "in", "1,2")]).filter(~F.col("flux").isin(1.0, 2.0)).count() == 0
    assert select_fields(df, "pa,missing,id").columns == ["pa", "id"]
    assert select_fields(df, "missing").columns == df.columns
