"""Reports over whole published catalogues: what versions changed, and predicted brightness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.functions.versions import is_valid_version, version_key
from skyframe.operators.catalogues import latest_per_name, published
from skyframe.operators.crossmatch import nearest_in_other_catalogues
from skyframe.schema import COMPONENT_COLUMNS
from skyframe.sources.tables import tables_of

# Columns whose values make a component differ between versions.
COMPARED = [c for c in COMPONENT_COLUMNS if c != "component_id"]


def version_pairs(catalogues: DataFrame) -> DataFrame:
    """Each published version with the next lower one of its name; equal numbers count once, by the lowest id."""
    cats = published(catalogues).filter(is_valid_version(F.col("version")))
    cats = cats.select("catalogue_name", "id", "version", version_key(F.col("version")).alias("k"))
    cats = cats.groupBy("catalogue_name", "k").agg(F.min("id").alias("id"), F.min_by("version", "id").alias("version"))
    by_version = Window.partitionBy("catalogue_name").orderBy("k")
    pairs = cats.select(
        "catalogue_name", "id", "version",
        F.lag("id").over(by_version).alias("previous_id"), F.lag("version").over(by_version).alias("previous_version"),
    )
    return pairs.filter(F.col("previous_id").isNotNull())


def compare_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components that each published version added, removed or changed against the one before.

    Components pair by ``component_id``; where a version repeats one, its row
    with the lowest id counts.
    """
    t = tables_of(spark, tables_dir)
    pairs = version_pairs(t.catalogues)
    sides = pairs.select("*", F.explode(F.array(
        F.struct(F.col("id").alias("gsm_id"), F.lit(True).alias("is_new")),
        F.struct(F.col("previous_id").alias("gsm_id"), F.lit(False).alias("is_new")),
    )).alias("side")).select("catalogue_name", "version", "previous_version", "side.*")
    rows = t.components.select("gsm_id", "id", "component_id", F.struct(*COMPARED).alias("row")).join(sides, "gsm_id")
    first = lambda side: F.min_by(F.when(side, F.col("row")), F.when(side, F.col("id")))
    both = rows.groupBy("catalogue_name", "version", "previous_version", "component_id").agg(
        first(F.col("is_new")).alias("new"), first(~F.col("is_new")).alias("old")
    )
    differing = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in COMPARED]))
    paired = F.col("new").isNotNull() & F.col("old").isNotNull()
    changed = both.withColumn("changed_columns", F.when(paired, differing).otherwise(F.array().cast("array<string>")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return changed.filter(~paired | (F.size("changed_columns") > 0)).select(
        "catalogue_name", "version", "previous_version", "component_id", change.alias("change"), "changed_columns"
    )


def flux_at(frequency_hz: float) -> Column:
    """Flux of a component row at a frequency, from its spectrum.

    The terms are a power law's exponent, as a polynomial in log10 of the
    frequency ratio, where ``log_spec_idx`` is true; else a polynomial in the
    ratio less one. Null and NaN terms count as 0; without terms the spectrum is flat.
    """
    flux, ref = F.col("i_pol_jy"), F.col("ref_freq_hz")
    ratio = F.lit(float(frequency_hz)) / F.when((ref > 0) & ~F.isnan(ref), ref)
    terms = F.reverse(F.transform("spec_idx", lambda c: F.nanvl(F.coalesce(c, F.lit(0.0)), F.lit(0.0))))
    polynomial = lambda x: F.aggregate(terms, F.lit(0.0), lambda total, c: total * x + c)
    curved = F.when(F.col("log_spec_idx"), flux * F.pow(ratio, polynomial(F.log10(ratio)))).otherwise(
        flux + (ratio - 1) * polynomial(ratio - 1)
    )
    return F.when(F.coalesce(F.size("spec_idx"), F.lit(0)) <= 0, flux).otherwise(curved)


def latest_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The components of each name's latest published version, with ``catalogue_name`` and ``version``."""
    t = tables_of(spark, tables_dir)
    latest = latest_per_name(t.catalogues)
    return t.components.join(latest, t.components["gsm_id"] == latest["catalogue_id"])


def flux_at_frequency(spark: SparkSession, tables_dir: str, frequency_hz: float = 150e6) -> DataFrame:
    """Predicted flux of every component of each name's latest version at ``frequency_hz``."""
    rows = latest_components(spark, tables_dir)
    return rows.select("id", "catalogue_name", "version", "component_id", flux_at(frequency_hz).alias("flux_jy"))


def crossmatch_catalogues(spark: SparkSession, tables_dir: str, radius_deg: float = 0.1) -> DataFrame:
    """Nearest counterpart of every current component in the other catalogues, to confirm sources and compare surveys."""
    return nearest_in_other_catalogues(latest_components(spark, tables_dir), radius_deg)
