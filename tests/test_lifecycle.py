"""Stage, commit, reject, delete and expire on an append-only store built from small tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from skyframe.plans import lifecycle as L

NOW = dt.datetime(2026, 12, 20)


class Stopped(Exception):
    pass


def contents(store):
    """The store's rows, without ids drawn at random."""
    cats = store.catalogues.withColumn("upload_id", F.regexp_replace("upload_id", "^init-.*", "init"))
    return [rows_of(t) for t in (cats, store.components, store.staged, store.upload_events)]


def test_unknown_ids_are_errors(spark):
    from skyframe.plans import queries as Q

    d = data_dir("sf0.001")
    with pytest.raises(KeyError):
        Q.catalogue_by_id_report(spark, d, catalogue_id=999_999)
    with pytest.raises(KeyError):
        L.delete_catalogue(spark, d, catalogue_id=999_999)
    assert Q.catalogue_by_id_report(spark, d, catalogue_id=14).count() == 1
