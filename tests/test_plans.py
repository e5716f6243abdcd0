"""Physical plans keep to the intended strategies: pruning, partial limits, no Python rows."""

from __future__ import annotations

import re

from conftest import data_dir
from skyframe.plans import  queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_session_time_zone(spark):
    from conftest import rows_of
    from skyframe.plans import lifecycle, tasks

    d = data_dir("sf0.01")
    before = (rows_of(lifecycle.expire_staging(spark, d)), rows_of(tasks.fold_upload_events(spark, d)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = (rows_of(lifecycle.expire_staging(spark, d)), rows_of(tasks.fold_upload_events(spark, d)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
