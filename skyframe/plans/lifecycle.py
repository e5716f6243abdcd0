"""Catalogue lifecycle jobs: stage, review, commit, reject, import, delete, expire.

Each changing job is an ``apply_*`` function on a
:class:`~skyframe.sinks.store.CatalogueStore`. It takes effect as a whole or not
at all, so after a stop it is simply run again. The functions that take
``(spark, tables_dir)`` run the same job on a new store over the tables of that
folder, or on the store given in its place, and return the job's report.
"""

from __future__ import annotations

import datetime as dt

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.text import wall_clock
from skyframe.functions.versions import is_valid_version, version_key
from skyframe.operators import maintenance as M
from skyframe.operators import requests as R
from skyframe.operators.catalogues import assign_versions, published
from skyframe.operators.cone import cone_filter
from skyframe.operators.ordering import number_rows
from skyframe.operators.tasks import fold_events
from skyframe.plans.ingest import UploadScan, upload_verdicts
from skyframe.schema import CATALOGUES, COMPONENT_COLUMNS, STAGED_COMPONENTS
from skyframe.session import materialise, scratch_folder
from skyframe.sinks.store import CatalogueStore
from skyframe.sources.tables import tables_of

# End of the data span; the default "now" of the expiry report.
DEFAULT_NOW = dt.datetime(2026, 12, 20)


# ---------------------------------------------------------------------------
# Reports over the current tables
# ---------------------------------------------------------------------------

def catalogue_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published and staged component rows of every catalogue version."""
    t = tables_of(spark, tables_dir)
    return M.catalogue_row_counts(t.catalogues, t.components, t.staged)


def orphaned_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged uploads that belong to no catalogue (cleanup removes them)."""
    t = tables_of(spark, tables_dir)
    return M.orphaned_staging(t.staged, t.catalogues)


def audit_partial_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged uploads with a catalogue: clean, incomplete commit or leftover data."""
    t = tables_of(spark, tables_dir)
    return M.audit_partial_commits(t.staged, t.catalogues, t.components)


def expire_staging(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW,
                   hours: float = M.DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Staged catalogues older than the retention age, with their staged rows (dry run)."""
    t = tables_of(spark, tables_dir)
    return M.expire_report(t.catalogues, t.staged, now, hours)


def delete_catalogue(spark: SparkSession, tables_dir: str, catalogue_id: int = 20) -> DataFrame:
    """Rows a delete of one catalogue version would remove (dry run)."""
    t = tables_of(spark, tables_dir)
    return M.delete_report(t.catalogues, t.components, t.staged, catalogue_id)


def find_published_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose ID is already published under the same catalogue."""
    t = tables_of(spark, tables_dir)
    return M.published_collisions(t.staged, t.components)


def review_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged upload's size and its last ten staged rows."""
    t = tables_of(spark, tables_dir)
    return M.review_uploads(t.staged, t.catalogues)


# ---------------------------------------------------------------------------
# Commit
# ---------------------------------------------------------------------------

@dataclass
class CommitPlan:
    report: DataFrame       # catalogue_id, upload_id, catalogue_name, version, n_rows
    new_rows: DataFrame     # component rows to publish
    catalogues: DataFrame   # the catalogue table after the commit


def conflicting_catalogues(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``gsm_id`` of catalogues whose new rows repeat a component ID or have one that is published already."""
    ids = rows.select("gsm_id", "component_id", F.lit(True).alias("new"))
    published = components.join(ids.select("gsm_id").distinct(), "gsm_id", "left_semi")
    both = ids.unionByName(published.select("gsm_id", "component_id", F.lit(False).alias("new")))
    repeated = both.groupBy("gsm_id", "component_id").agg(F.count(F.lit(1)).alias("n"), F.max("new").alias("new"))
    return repeated.filter((F.col("n") > 1) & F.col("new")).select("gsm_id").distinct()


def published_as(catalogues: DataFrame, versions: DataFrame) -> DataFrame:
    """The catalogue table with the catalogues of ``versions (catalogue_id, version)`` published."""
    new = versions.select(F.col("catalogue_id").alias("_id"), F.col("version").alias("_version"))
    joined = catalogues.join(new, catalogues["id"] == new["_id"], "left")
    changed = {"version": F.coalesce("_version", "version"), "staging": F.col("staging") & F.col("_id").isNull()}
    return joined.select(*[changed.get(c, F.col(c)).alias(c) for c in CATALOGUES.fieldNames()])


def plan_commit(tables) -> CommitPlan:
    """Publish every staged catalogue (staging, no version, at least one staged row).

    A candidate with a component ID repeated among its staged rows, or published
    under its id already, is refused whole and stays staged. The others take
    successive versions in ascending id where they share a name. Staged rows
    move under the catalogue id with fresh component ids.
    """
    cats, staged, comps = tables.catalogues, tables.staged, tables.components
    waiting = cats.filter(F.col("staging") & F.col("version").isNull())
    rows = staged.drop("gsm_id").join(waiting.select("upload_id", F.col("id").alias("gsm_id")), "upload_id")
    rows = rows.join(conflicting_catalogues(rows, comps), "gsm_id", "left_anti")
    counts = M.counts_by(rows.select("gsm_id"), "gsm_id", "n_rows").withColumnRenamed("gsm_id", "catalogue_id")
    named = waiting.select(F.col("id").alias("catalogue_id"), "upload_id", "catalogue_name")
    report = assign_versions(named.join(counts, "catalogue_id"), cats, "catalogue_id").select(
        "catalogue_id", "upload_id", "catalogue_name", "version", "n_rows"
    )
    return CommitPlan(report, with_component_ids(rows, comps), published_as(cats, report))


def with_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` as published components, with ids above those of ``components``."""
    base = components.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    order = [F.col("gsm_id").asc(), F.col("upload_id").asc(), F.col("component_id").asc()]
    return _new_ids(rows.drop("id"), base, order).select("id", "gsm_id", *COMPONENT_COLUMNS)


def store_over(spark: SparkSession, source, start_empty: tuple[str, ...] = ()) -> CatalogueStore:
    """``source`` itself if it is a store, else a new store over the tables of that folder."""
    if isinstance(source, CatalogueStore):
        return source
    return CatalogueStore(spark, scratch_folder(spark, "catalogue-store"), tables_of(spark, source), start_empty)


def commit_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each staged catalogue; returns its version and row count."""
    return apply_commit(store_over(spark, tables_dir))


def status_events(uploads: DataFrame, status: str, now: dt.datetime, message=None) -> DataFrame:
    """New task events, one per row of ``uploads`` (unique upload_id); ``message`` may use its columns."""
    return uploads.select(
        F.xxhash64("upload_id", F.lit(status), wall_clock(now)).alias("event_id"),
        "upload_id",
        F.lit(status).alias("status"),
        (message if message is not None else F.lit(None).cast("string")).alias("message"),
        F.lit(None).cast("string").alias("file_name"),
        wall_clock(now).alias("event_time"),
        wall_clock(now).alias("received_at"),
    )


def apply_commit(store: CatalogueStore, now: dt.datetime | None = None) -> DataFrame:
    """Publish the staged catalogues of a store; returns the report of :func:`plan_commit`."""
    plan = plan_commit(store)
    report = materialise(plan.report, "commit-report")
    load = store.open()
    load.components(plan.new_rows)
    load.remove("upload", report.select("upload_id"))
    load.events(status_events(report, "completed", now or dt.datetime.now()))
    load.finish(published_as(store.catalogues, report))
    return report


def commit_then_query(spark: SparkSession, tables_dir: str, ra: float = 150.3125, dec: float = -31.1875,
                      radius: float = 3.0) -> DataFrame:
    """Commit all staged uploads, then list the published components in a cone, marking the new ones."""
    store = store_over(spark, tables_dir)
    before = store.components.select(F.max("id")).first()[0] or 0
    apply_commit(store)
    cats = store.catalogues.filter(~F.col("staging")).select(F.col("id").alias("catalogue_id"), "catalogue_name", "version")
    rows = cone_filter(store.components, ra, dec, radius)
    return rows.join(cats, rows["gsm_id"] == cats["catalogue_id"]).select(
        "catalogue_id", "catalogue_name", "version", "component_id", "ra_deg", "dec_deg", "i_pol_jy",
        (F.col("id") > before).alias("is_new"),
    )


def apply_finish_commits(store: CatalogueStore, now: dt.datetime | None = None) -> DataFrame:
    """Complete catalogues that have a version but are still staged, with rows left to publish.

    Adds each staged component ID that is not published under the catalogue yet,
    from its staged row with the lowest id. Returns the catalogues with their
    published rows before and after.
    """
    cats, staged, comps = store.catalogues, store.staged, store.components
    half = cats.filter(F.col("staging") & F.col("version").isNotNull())
    half = half.join(staged.select("upload_id"), "upload_id", "left_semi").select(
        F.col("id").alias("catalogue_id"), "upload_id", "catalogue_name", "version"
    )
    half = materialise(half, "half-published")
    rows = staged.drop("gsm_id").join(half.select("upload_id", F.col("catalogue_id").alias("gsm_id")), "upload_id")
    first = rows.groupBy("gsm_id", "component_id").agg(F.min_by(F.struct(*rows.columns), "id").alias("row")).select("row.*")
    there = comps.select("gsm_id", "component_id").join(half.select(F.col("catalogue_id").alias("gsm_id")), "gsm_id", "left_semi")
    missing = materialise(first.join(there, ["gsm_id", "component_id"], "left_anti"), "unpublished")
    count = lambda df, name: M.counts_by(df.select(F.col("gsm_id").alias("catalogue_id")), "catalogue_id", name)
    report = half.join(count(there, "n_before"), "catalogue_id", "left").join(count(missing, "n_added"), "catalogue_id", "left")
    report = report.na.fill(0, ["n_before", "n_added"]).withColumn("n_after", F.col("n_before") + F.col("n_added"))
    report = materialise(report, "finish-report")
    load = store.open()
    load.components(with_component_ids(missing, comps))
    load.remove("upload", report.select("upload_id"))
    load.events(status_events(report, "completed", now or dt.datetime.now()))
    load.finish(published_as(cats, report))
    return report


def finish_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish every interrupted commit; returns the rows published before, added and after."""
    return apply_finish_commits(store_over(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reject
# ---------------------------------------------------------------------------

def plan_reject(tables, upload_id: str) -> DataFrame:
    """The staged catalogue of ``upload_id`` and its staged row count; raises if it is not staged."""
    cat = tables.catalogues.filter(
        (F.col("upload_id") == upload_id) & F.col("staging") & F.col("version").isNull()
    )
    found = cat.select("id").limit(2).collect()
    if not found:
        raise ValueError(f"upload {upload_id} is not staged")
    n = tables.staged.filter(F.col("upload_id") == upload_id).select(F.count(F.lit(1))).scalar()
    return cat.select("upload_id", F.col("id").alias("catalogue_id"), n.cast("long").alias("n_deleted"))


def reject_upload(spark: SparkSession, tables_dir: str, catalogue_name: str = "CALIB-bright") -> DataFrame:
    """Reject the staged upload of the named catalogue: its staged rows and catalogue go."""
    store = store_over(spark, tables_dir)
    row = store.catalogues.filter(
        (F.col("catalogue_name") == catalogue_name) & F.col("staging") & F.col("version").isNull()
    ).orderBy("id").select("upload_id").first()
    if row is None:
        raise ValueError(f"no staged upload of catalogue {catalogue_name!r}")
    return apply_reject(store, row["upload_id"])


def apply_reject(store: CatalogueStore, upload_id: str, now: dt.datetime | None = None) -> DataFrame:
    """Delete a staged upload's rows and catalogue; its task stays, as failed."""
    report = materialise(plan_reject(store, upload_id), "reject-report")
    load = store.open()
    load.remove("upload", report.select("upload_id"))
    load.events(status_events(report, "failed", now or dt.datetime.now(), F.lit("Rejected by user")))
    load.finish(store.catalogues.filter(F.col("upload_id") != upload_id))
    return report


# ---------------------------------------------------------------------------
# Delete and expire
# ---------------------------------------------------------------------------

def apply_delete(store: CatalogueStore, catalogue_id: int) -> DataFrame:
    """Delete one catalogue with its published and staged rows; task rows stay."""
    report = M.delete_report(store.catalogues, store.components, store.staged, catalogue_id, deleted=True)
    report = materialise(report, "delete-report")
    cat = store.catalogues.filter(F.col("id") == catalogue_id)
    uploads = store.staged.filter(F.col("gsm_id") == catalogue_id).select("upload_id").union(cat.select("upload_id"))
    load = store.open()
    load.remove("catalogue", cat.select("id"))
    load.remove("upload", uploads.distinct())
    load.finish(store.catalogues.filter(F.col("id") != catalogue_id))
    return report


def prunable_versions(tables) -> DataFrame:
    """Every published catalogue with its rows and queued requests, and whether it can go (``deleted``).

    A version can go if it was replaced, that is if a higher number is published
    under its name, and no queued request resolves to it.
    """
    cats = published(tables.catalogues).select(F.col("id").alias("catalogue_id"), "upload_id", "catalogue_name", "version")
    number = F.when(is_valid_version(F.col("version")), version_key(F.col("version")))
    newest = cats.groupBy("catalogue_name").agg(F.max(number).alias("newest"))
    validated = R.validate_requests(R.eligible_requests(tables.flows), tables.processing_blocks)
    asked = R.resolve_requests(validated, tables.catalogues).filter("outcome = 'ok'").groupBy("catalogue_id").agg(F.count("*").alias("n_requests"))
    rows = M.counts_by(tables.components.select(F.col("gsm_id").alias("catalogue_id")), "catalogue_id", "n_rows")
    report = cats.join(newest, "catalogue_name").join(rows, "catalogue_id", "left").join(asked, "catalogue_id", "left")
    report = report.na.fill(0, ["n_rows", "n_requests"])
    deleted = F.coalesce(number < F.col("newest"), F.lit(False)) & (F.col("n_requests") == 0)
    return report.select("catalogue_id", "upload_id", "catalogue_name", "version", "n_rows", "n_requests", deleted.alias("deleted"))


def apply_prune(store: CatalogueStore) -> DataFrame:
    """Delete replaced versions that no request needs, with their rows, then compact the store.

    After a stop, running it again deletes what is left and compacts.
    """
    report = materialise(prunable_versions(store), "prune-report")
    gone = report.filter("deleted")
    if not gone.isEmpty():
        left_over = store.staged.join(gone.select(F.col("catalogue_id").alias("gsm_id")), "gsm_id", "left_semi").select("upload_id")
        load = store.open()
        load.remove("catalogue", gone.select("catalogue_id"))
        load.remove("upload", gone.select("upload_id").union(left_over).distinct())
        load.finish(store.catalogues.join(gone.select(F.col("catalogue_id").alias("id")), "id", "left_anti"))
    store.compact()
    return report.drop("upload_id")


def prune_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete replaced catalogue versions that no queued request needs; every version is a full copy."""
    return apply_prune(store_over(spark, tables_dir))


def apply_expire(store: CatalogueStore, now: dt.datetime, hours: float = M.DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Remove expired staged catalogues with their rows, and staged rows without a catalogue.

    Returns what :func:`~skyframe.operators.maintenance.leftover_uploads` finds
    after the expired ones are gone; of that, only the orphans are removed.
    """
    cats, staged = store.catalogues, store.staged
    expired = materialise(M.expired_catalogues(cats, now, hours).select("id", "upload_id"), "expired")
    kept = cats.join(expired.select("id"), "id", "left_anti")
    staged = staged.join(expired.select("upload_id"), "upload_id", "left_anti")
    findings = materialise(M.leftover_uploads(kept, store.components, staged), "leftover-uploads")
    load = store.open()
    orphans = findings.filter(F.col("finding") == "orphaned").select("upload_id")
    load.remove("upload", expired.select("upload_id").union(orphans))
    load.finish(kept)
    return findings


def expire_apply(spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_NOW,
                 hours: float = M.DEFAULT_RETENTION_HOURS) -> DataFrame:
    """Delete expired and orphaned staging data; returns the orphans and partial commits found."""
    return apply_expire(store_over(spark, tables_dir), now, hours)


# ---------------------------------------------------------------------------
# Stage and import
# ---------------------------------------------------------------------------

@dataclass
class StagePlan:
    report: DataFrame       # upload_id, status, n_rows, n_errors, catalogue_name
    staged_rows: DataFrame  # typed rows of the uploads that pass
    catalogues: DataFrame   # new catalogue rows (staging, no version)
    errors: DataFrame       # validation report rows
    verdicts: DataFrame
    reasons: DataFrame      # upload_id, reason: why a failed upload failed


def _new_ids(df: DataFrame, base, order: list, name: str = "id") -> DataFrame:
    return number_rows(df, order, "_n").withColumn(name, (base + F.col("_n")).cast("long")).drop("_n")


def plan_stage(tables, now: dt.datetime | None = None, exclude_uploads: DataFrame | None = None) -> StagePlan:
    """Validate every upload as a whole; passing ones become staged rows and a catalogue."""
    now = now or dt.datetime.now()
    files = tables.upload_files
    meta = tables.upload_metadata
    if exclude_uploads is not None:
        files = files.join(exclude_uploads, "upload_id", "left_anti")
        meta = meta.join(exclude_uploads, "upload_id", "left_anti")
    scan = UploadScan.of(files)
    # The verdicts feed the report, the staged rows and the catalogue rows;
    # materialise them once (one row per upload).
    verdicts = materialise(upload_verdicts(scan, meta), "verdicts")
    report = verdicts.select("upload_id", "status", "n_rows", "n_errors", "catalogue_name")
    ok = verdicts.filter(F.col("status") == "staged")
    rows = scan.typed.join(ok.select("upload_id"), "upload_id", "left_semi")
    base = tables.staged.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    staged_rows = _new_ids(rows, base, [F.col("upload_id").asc(), F.col("file_idx").asc(), F.col("row_num").asc()])
    staged_rows = staged_rows.withColumn("gsm_id", F.lit(None).cast("long")).select(*STAGED_COMPONENTS.fieldNames())
    cat_base = tables.catalogue_ids.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new_cats = _new_ids(ok, cat_base, [F.col("upload_id").asc()]).select(
        "id", F.lit(None).cast("string").alias("version"), "catalogue_name", "upload_id",
        F.lit(True).alias("staging"), wall_clock(now).alias("uploaded_at"),
        "description", "author", "reference", "notes", "freq_min_hz", "freq_max_hz",
    )
    faults = scan.audit.filter(F.col("fault").isNotNull()).groupBy("upload_id").agg(
        F.concat_ws(", ", F.sort_array(F.collect_list(F.concat(
            F.lit("file "), F.col("file_idx").cast("string"), F.lit(": "), F.col("fault"),
            F.when(F.col("line").isNotNull(), F.concat(F.lit(" at line "), F.col("line").cast("string")))
            .otherwise(F.lit("")),
        )))).alias("_faults"),
        F.count(F.lit(1)).alias("_n_faults"),
    )
    failed = verdicts.filter(F.col("status") == "failed").join(faults, "upload_id", "left")
    meta_errors = F.when(F.col("metadata_error").isNotNull(), 1).otherwise(0)
    n_bad_rows = F.col("n_errors") - F.coalesce("_n_faults", F.lit(0)) - meta_errors
    reasons = failed.select(
        "upload_id",
        F.concat_ws(
            ", ",
            F.col("_faults"),
            F.when(F.col("metadata_error").isNotNull(), F.concat(F.lit("metadata: "), F.col("metadata_error"))),
            F.when(n_bad_rows > 0, F.concat(n_bad_rows.cast("string"), F.lit(" invalid records"))),
        ).alias("reason"),
    )
    return StagePlan(report, staged_rows, new_cats, scan.report, verdicts, reasons)


def stage_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage or fail every upload as a whole; returns its record and error counts."""
    return apply_stage(store_over(spark, tables_dir, start_empty=("upload_events",)), tables_of(spark, tables_dir))


def _already_processed(store: CatalogueStore) -> DataFrame:
    """Uploads that already have a staged or failed outcome in the task log."""
    tasks = fold_events(store.upload_events)
    return tasks.filter(F.col("status").isin("staged", "failed", "completed")).select("upload_id")


class _WithUploads:
    """A store's tables, beside uploads from elsewhere."""

    def __init__(self, store: CatalogueStore, uploads):
        self.catalogues, self.catalogue_ids = store.catalogues, store.catalogue_ids
        self.components, self.staged = store.components, store.staged
        self.upload_files, self.upload_metadata = uploads.upload_files, uploads.upload_metadata


def apply_stage(store: CatalogueStore, uploads, now: dt.datetime | None = None) -> DataFrame:
    """Stage new uploads into the store; an upload with an outcome already is skipped."""
    now = now or dt.datetime.now()
    plan = plan_stage(_WithUploads(store, uploads), now, materialise(_already_processed(store), "processed"))
    report = materialise(plan.report, "stage-report")
    staged = status_events(report.filter(F.col("status") == "staged"), "staged", now)
    failed = status_events(plan.reasons, "failed", now, F.col("reason"))
    load = store.open()
    load.staged(plan.staged_rows)
    load.append("validation_report", plan.errors)
    load.append("stage_outcomes", report)
    load.events(staged.unionByName(failed))
    load.finish(store.catalogues.unionByName(plan.catalogues))
    return report


def plan_import(tables, now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Uploads loaded straight to published versions; returns (report, catalogue rows, component rows)."""
    now = now or dt.datetime.now()
    stage = plan_stage(tables, now)
    cand = stage.verdicts.filter((F.col("status") == "staged") & F.col("has_catalogue_name"))
    cand = cand.select(
        F.col("upload_id").alias("source_upload_id"), "catalogue_name",
        F.when(F.col("description") == "", F.concat(F.lit("Import of "), F.col("catalogue_name")))
        .otherwise(F.col("description")).alias("description"),
        "author", "reference", "notes", "freq_min_hz", "freq_max_hz", "n_rows",
    )
    cand = assign_versions(cand, tables.catalogues, "source_upload_id")
    report = cand.select("source_upload_id", "catalogue_name", "version", F.col("n_rows").cast("long"))
    cat_base = tables.catalogue_ids.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    new_cats = _new_ids(cand, cat_base, [F.col("source_upload_id").asc()])
    cat_rows = new_cats.select(
        "id", "version", "catalogue_name",
        F.concat(F.lit("init-"), F.expr("uuid()")).alias("upload_id"),
        F.lit(False).alias("staging"), wall_clock(now).alias("uploaded_at"),
        "description", "author", "reference", "notes", "freq_min_hz", "freq_max_hz",
    )
    rows = stage.staged_rows.join(
        new_cats.select(F.col("source_upload_id").alias("upload_id"), F.col("id").alias("_gid")), "upload_id"
    ).withColumn("gsm_id", F.col("_gid"))
    comp_base = tables.components.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    order = [F.col("gsm_id").asc(), F.col("upload_id").asc(), F.col("component_id").asc()]
    comp_rows = _new_ids(rows.drop("id"), comp_base, order)
    return report, cat_rows, comp_rows.select("id", "gsm_id", *COMPONENT_COLUMNS)


def import_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all valid uploads directly; returns their versions and row counts."""
    return apply_import(store_over(spark, tables_dir), tables_of(spark, tables_dir))


def apply_import(store: CatalogueStore, uploads, now: dt.datetime | None = None) -> DataFrame:
    """Publish valid uploads directly (no review, no task rows)."""
    report, cat_rows, comp_rows = plan_import(_WithUploads(store, uploads), now)
    report = materialise(report, "import-report")
    load = store.open()
    load.components(comp_rows)
    load.finish(store.catalogues.unionByName(cat_rows))
    return report


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the reports above return, over views named like the tables.
# ---------------------------------------------------------------------------

CATALOGUE_ROW_COUNTS_SQL = """
SELECT c.id AS catalogue_id, c.catalogue_name, c.version, c.staging,
       (SELECT count(*) FROM sky_components s WHERE s.gsm_id = c.id) AS published_rows,
       (SELECT count(*) FROM staged_components s WHERE s.gsm_id = c.id) AS staged_rows
FROM catalogue_versions c
"""

ORPHANED_STAGING_SQL = """
SELECT upload_id, count(*) AS n_rows FROM staged_components
WHERE upload_id NOT IN (SELECT upload_id FROM catalogue_versions)
GROUP BY upload_id
"""

AUDIT_PARTIAL_COMMITS_SQL = """
WITH u AS (SELECT DISTINCT upload_id FROM staged_components),
c AS (SELECT u.upload_id, c.id AS catalogue_id, c.staging FROM u JOIN catalogue_versions c ON u.upload_id = c.upload_id),
n AS (SELECT c.*, (SELECT count(*) FROM sky_components s WHERE s.gsm_id = c.catalogue_id) AS published_rows FROM c)
SELECT upload_id, catalogue_id, published_rows,
       CASE WHEN published_rows = 0 THEN 'clean' WHEN staging THEN 'incomplete_commit' ELSE 'leftover_data' END AS state
FROM n
"""

EXPIRE_STAGING_SQL = """
SELECT c.id AS catalogue_id, c.upload_id, c.uploaded_at,
       (SELECT count(*) FROM staged_components s WHERE s.upload_id = c.upload_id) AS staged_rows
FROM catalogue_versions c
WHERE c.staging AND c.uploaded_at < TIMESTAMP '2026-12-20 00:00:00' - INTERVAL 168 HOUR
"""

DELETE_CATALOGUE_SQL = """
SELECT c.id AS catalogue_id, c.catalogue_name, c.version,
       (SELECT count(*) FROM sky_components s WHERE s.gsm_id = c.id) AS published_rows,
       (SELECT count(*) FROM staged_components s WHERE s.gsm_id = c.id OR s.upload_id = c.upload_id) AS staged_rows,
       false AS deleted
FROM catalogue_versions c WHERE c.id = 20
"""

FIND_PUBLISHED_COLLISIONS_SQL = """
SELECT s.id AS staged_id, s.upload_id, s.gsm_id, s.component_id, p.id AS published_id
FROM staged_components s JOIN sky_components p ON s.gsm_id = p.gsm_id AND s.component_id = p.component_id
"""

REVIEW_UPLOAD_SQL = """
WITH pending AS (SELECT upload_id, catalogue_name FROM catalogue_versions WHERE staging AND version IS NULL),
rows AS (SELECT s.*, row_number() OVER (PARTITION BY s.upload_id ORDER BY s.id DESC) AS r,
                count(*) OVER (PARTITION BY s.upload_id) AS n
         FROM staged_components s WHERE s.upload_id IN (SELECT upload_id FROM pending)),
shown AS (SELECT * FROM rows WHERE r <= 10)
SELECT p.upload_id, p.catalogue_name, coalesce(s.n, 0) AS n_rows,
       CASE WHEN s.n > 0 THEN CAST(s.n - least(s.n, 10) + 1 AS VARCHAR) || '-' || CAST(s.n AS VARCHAR) END AS row_range,
       CAST(least(s.n, 10) - s.r + 1 AS INTEGER) AS pos, s.id, s.component_id, s.ra_deg, s.dec_deg, s.i_pol_jy
FROM pending p LEFT JOIN shown s ON p.upload_id = s.upload_id
"""

COMMIT_UPLOAD_SQL = r"""
WITH counts AS (SELECT upload_id, count(*) AS n_rows FROM staged_components GROUP BY upload_id),
cand AS (
  SELECT c.id AS catalogue_id, c.upload_id, c.catalogue_name, n.n_rows,
         row_number() OVER (PARTITION BY c.catalogue_name ORDER BY c.id) AS step
  FROM catalogue_versions c JOIN counts n ON c.upload_id = n.upload_id
  WHERE c.staging AND c.version IS NULL),
top AS (
  SELECT catalogue_name, ma, mi, pa FROM (
    SELECT catalogue_name,
           CAST(split_part(version, '.', 1) AS DECIMAL(38,0)) AS ma, CAST(split_part(version, '.', 2) AS DECIMAL(38,0)) AS mi,
           CAST(split_part(version, '.', 3) AS DECIMAL(38,0)) AS pa,
           row_number() OVER (PARTITION BY catalogue_name ORDER BY CAST(split_part(version, '.', 1) AS DECIMAL(38,0)) DESC,
             CAST(split_part(version, '.', 2) AS DECIMAL(38,0)) DESC, CAST(split_part(version, '.', 3) AS DECIMAL(38,0)) DESC) AS r
    FROM catalogue_versions WHERE regexp_full_match(version, '[0-9]+\.[0-9]+\.[0-9]+')) WHERE r = 1)
SELECT c.catalogue_id, c.upload_id, c.catalogue_name,
       CASE WHEN t.ma IS NULL THEN '0.' || CAST(c.step AS VARCHAR) || '.0'
            ELSE CAST(t.ma AS VARCHAR) || '.' || CAST(t.mi + c.step AS VARCHAR) || '.' || CAST(t.pa AS VARCHAR) END AS version,
       c.n_rows
FROM cand c LEFT JOIN top t ON c.catalogue_name = t.catalogue_name
"""
