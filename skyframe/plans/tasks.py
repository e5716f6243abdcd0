"""Upload task reports: tasks folded from status events, upload listings and statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyframe.operators import tasks as TK
from skyframe.sources.tables import tables_of


def fold_upload_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current task per upload: status, reason, files received and last update."""
    return TK.fold_events(tables_of(spark, tables_dir).upload_events)


def list_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload known from tasks or catalogues, with status and catalogue."""
    t = tables_of(spark, tables_dir)
    return TK.list_uploads(TK.fold_events(t.upload_events), t.catalogues)


def upload_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State, error list, file count and catalogue metadata of every upload."""
    t = tables_of(spark, tables_dir)
    return TK.upload_status(TK.fold_events(t.upload_events), t.catalogues)


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the reports above return, over views named like the tables.
# ---------------------------------------------------------------------------

FOLD_UPLOAD_EVENTS_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM upload_events ORDER BY event_id),
agg AS (
  SELECT upload_id,
         arg_max(status, (event_time, event_id)) AS status,
         max((event_time, event_id)) AS last_key,
         count(file_name) AS files_uploaded,
         list(message ORDER BY event_time, event_id) FILTER (WHERE message IS NOT NULL) AS msgs
  FROM ev GROUP BY upload_id)
SELECT upload_id, status,
       CASE WHEN msgs IS NULL OR len(msgs) = 0 THEN NULL
            ELSE list_reduce(msgs, lambda acc, m: CASE WHEN length(acc) < 2 THEN m ELSE acc || ', ' || m END) END AS reason,
       files_uploaded, last_key[1] AS last_update
FROM agg
"""

LIST_UPLOADS_SQL = f"""
WITH t AS ({FOLD_UPLOAD_EVENTS_SQL})
SELECT coalesce(t.upload_id, c.upload_id) AS upload_id, t.upload_id IS NOT NULL AS has_task,
       CASE WHEN t.upload_id IS NOT NULL THEN t.status ELSE 'unknown' END AS status,
       CASE WHEN t.upload_id IS NOT NULL THEN t.reason ELSE 'Didn''t use the upload API' END AS reason,
       c.id AS catalogue_id, c.catalogue_name, c.version, c.staging
FROM t FULL OUTER JOIN catalogue_versions c ON t.upload_id = c.upload_id
"""

UPLOAD_STATUS_SQL = f"""
WITH t AS ({FOLD_UPLOAD_EVENTS_SQL})
SELECT coalesce(t.upload_id, c.upload_id) AS upload_id,
       CASE WHEN t.upload_id IS NOT NULL THEN t.status WHEN c.staging THEN 'pending' ELSE 'completed' END AS state,
       CASE WHEN t.reason IS NULL OR t.reason = '' THEN [] ELSE string_split(t.reason, ',') END AS errors,
       coalesce(t.files_uploaded, 0) AS files_uploaded, c.catalogue_name, c.description
FROM t FULL OUTER JOIN catalogue_versions c ON t.upload_id = c.upload_id
"""
