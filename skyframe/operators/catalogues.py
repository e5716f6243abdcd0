"""Catalogue-version bookkeeping: latest and next versions, metadata search.

The catalogue table holds one row per catalogue version and does not grow with
the component data, so per-name aggregates here are small; they still run as
ordinary (partially aggregated) group-bys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.functions.versions import FIRST_VERSION, bump_minor, is_valid_version, version_key
from skyframe.operators.filters import FieldFilter, apply_filters, select_fields
from skyframe.operators.ordering import DEFAULT_LIMIT, sort_columns, top_k


def published(catalogues: DataFrame) -> DataFrame:
    """Catalogue versions that are published (not staging)."""
    return catalogues.filter(~F.col("staging"))


def latest_per_name(catalogues: DataFrame) -> DataFrame:
    """Numerically highest valid published version of each name (lowest id on a tie).

    Columns: catalogue_name, catalogue_id, version.
    """
    valid = published(catalogues).filter(is_valid_version(F.col("version")))
    ranked = valid.select(
        "catalogue_name",
        F.struct(version_key(F.col("version")).alias("k"), (-F.col("id")).alias("neg_id")).alias("order"),
        F.struct(F.col("id").alias("catalogue_id"), "version").alias("row"),
    )
    best = ranked.groupBy("catalogue_name").agg(F.max_by("row", "order").alias("row"))
    return best.select("catalogue_name", "row.catalogue_id", "row.version")


def latest_of(catalogues: DataFrame) -> DataFrame:
    """The single catalogue rows holding the highest valid version among ``catalogues``.

    Used after the name and metadata filters have narrowed the candidates, so
    'latest' is taken over what remains. Ties keep the lowest id.
    """
    valid = catalogues.filter(is_valid_version(F.col("version")))
    order = F.struct(version_key(F.col("version")).alias("k"), (-F.col("id")).alias("t"))
    best = valid.agg(F.max(order).alias("_best"))
    keyed = valid.withColumn("_key", order)
    return keyed.join(best, keyed["_key"] == best["_best"], "left_semi").drop("_key")


def next_versions(catalogues: DataFrame) -> DataFrame:
    """Version each name gets at its next commit: highest valid version, minor + 1.

    Staged rows count when their version is valid. A name with no valid
    version gets 0.1.0. Columns: catalogue_name, latest_version, next_version.
    """
    keyed = catalogues.select(
        "catalogue_name",
        "version",
        version_key(F.col("version")).alias("k"),
        F.col("id"),
    )
    best = keyed.groupBy("catalogue_name").agg(
        F.max_by(F.struct("version", "k"), F.struct("k", -F.col("id"))).alias("best"),
        F.max("k").alias("k"),
    )
    return best.select(
        "catalogue_name",
        F.when(F.col("k").isNotNull(), F.col("best.version")).alias("latest_version"),
        F.when(F.col("k").isNotNull(), bump_minor(F.col("k"))).otherwise(F.lit(FIRST_VERSION)).alias("next_version"),
    )


def assign_versions(candidates: DataFrame, catalogues: DataFrame, order_col: str) -> DataFrame:
    """Give each candidate (with ``catalogue_name``) its new version.

    Candidates sharing a name take successive minor versions in ``order_col``
    order, starting at the name's next version.
    """
    keyed = catalogues.select("catalogue_name", version_key(F.col("version")).alias("k"))
    top = keyed.groupBy("catalogue_name").agg(F.max("k").alias("k"))
    w = Window.partitionBy("catalogue_name").orderBy(F.col(order_col).asc())
    with_step = candidates.withColumn("_step", F.row_number().over(w))
    joined = with_step.join(top, "catalogue_name", "left")
    first = F.struct(
        F.lit(0).cast("decimal(38,0)").alias("major"),
        F.lit(0).cast("decimal(38,0)").alias("minor"),
        F.lit(0).cast("decimal(38,0)").alias("patch"),
    )
    return joined.withColumn(
        "version",
        F.when(F.col("k").isNotNull(), bump_minor(F.col("k"), F.col("_step"))).otherwise(
            bump_minor(first, F.col("_step"))
        ),
    ).drop("_step", "k")


def search_catalogues(
    catalogues: DataFrame,
    filters: list[FieldFilter],
    sort: str | None = None,
    limit: int = DEFAULT_LIMIT,
    fields: str | None = None,
) -> DataFrame:
    """Filter, sort (ending with id), limit and project catalogue versions; staged ones included.

    The result carries ``pos``, the row's place in the sorted order.
    """
    matched = apply_filters(catalogues, filters)
    order = sort_columns(matched, sort)
    ranked = top_k(matched, order, limit, name="pos")
    if fields:
        keep = select_fields(ranked, fields).columns
        return ranked.select("pos", *[c for c in keep if c != "pos"])
    return ranked


def catalogue_by_id(catalogues: DataFrame, catalogue_id: int) -> DataFrame:
    """The one catalogue row with this id; raises if there is none."""
    row = catalogues.filter(F.col("id") == catalogue_id)
    if row.limit(1).count() == 0:
        raise KeyError(f"catalogue {catalogue_id} does not exist")
    return row


def list_components(components: DataFrame, catalogues: DataFrame) -> DataFrame:
    """Components with their catalogue's name, version and author (inner match on gsm_id)."""
    cats = catalogues.select(
        F.col("id").alias("_cat_id"), "catalogue_name", "version", "author"
    )
    # the catalogue table is small; Spark broadcasts it on its measured size
    return components.join(cats, components["gsm_id"] == cats["_cat_id"]).drop("_cat_id")
