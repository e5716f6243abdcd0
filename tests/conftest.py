"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
import tempfile
import warnings

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
warnings.filterwarnings("ignore", category=FutureWarning)

DATA = os.environ["TEST_DATA_DIR"]
TABLES = ["catalogue_versions", "sky_components", "staged_components", "upload_files",
          "upload_metadata", "upload_events", "lsm_flows", "processing_blocks"]


def data_dir(name: str) -> str:
    """A data set folder: sf0.001, sf0.01, sf0.1 under TEST_DATA_DIR, or its sibling 'odd'."""
    path = os.path.join(DATA, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(DATA.rstrip("/")), name)
    return path


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("skyframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(folder: str):
    """A DuckDB connection with one view per table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normal(value):
    """Comparable form of a cell: floats rounded, NaN as a marker, lists as tuples."""
    import datetime as dt
    import math

    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)
