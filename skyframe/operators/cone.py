"""Cone searches: one fixed cone over a table, and many cones at once.

A single cone is a filter whose declination band and RA intervals reach the
Parquet scan, followed by the exact great-circle test. Many cones are answered
with the zones algorithm (Gray, Nieto-Santisteban and Szalay, 2006): the sky is
cut into declination zones and these into cells by right ascension. Each cone is
exploded to the cells it touches, and cones and components meet in an equi-join
on (catalogue, zone, cell) with the exact distance as the residual condition. A
component lies in one cell, so no pair is produced twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyframe.functions.sphere import cone, ra_cell_of, ra_cells_touched, separation_deg, squared_chord, unit_vector, zone_of, zones_touched
from skyframe.session import materialise

# Height of a declination zone for the cone join, degrees.
ZONE_HEIGHT_DEG = 1.0
# Cells that a zone is cut into by right ascension for the cone join.
RA_CELLS = 24
# Up to this size in memory, requests with their cells may be broadcast.
BROADCAST_BYTES = 10 << 20
# Pairs to compare in one catalogue's sky cell; what has more is dealt out in parts, each about a second's work or two.
PART_PAIRS = 1 << 23


def cone_filter(df: DataFrame, ra0: float, dec0: float, radius: float) -> DataFrame:
    """Rows of ``df`` (with ra_deg, dec_deg) within ``radius`` degrees of (ra0, dec0)."""
    return df.filter(cone(F.col("ra_deg"), F.col("dec_deg"), ra0, dec0, radius))


def cone_search(df: DataFrame, ra0: float, dec0: float, radius: float) -> DataFrame:
    """:func:`cone_filter` plus ``sep_deg``, the distance from the centre in degrees."""
    return cone_filter(df, ra0, dec0, radius).withColumn(
        "sep_deg", separation_deg(F.col("ra_deg"), F.col("dec_deg"), F.lit(ra0), F.lit(dec0))
    )


def cones_search(df: DataFrame, cones: list[tuple[int, float, float, float]]) -> DataFrame:
    """Rows of ``df`` in each of several fixed cones, tagged with ``cone_no``.

    Each cone is its own pruned scan; the results are concatenated.
    """
    parts = [cone_filter(df, ra, dec, r).withColumn("cone_no", F.lit(n)) for n, ra, dec, r in cones]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cone_join(
    requests: DataFrame,
    components: DataFrame,
    zone_height_deg: float = ZONE_HEIGHT_DEG,
    extra: Column | None = None,
    ra_cells: int = RA_CELLS,
) -> DataFrame:
    """Pair every request with every component of its catalogue inside its cone.

    ``requests`` carries ``catalogue_id``, ``ra_deg``, ``dec_deg`` and
    ``fov_deg`` (a radius; 180 or more takes every valid position) plus any
    request columns to keep; request columns are prefixed ``req_`` in the
    output beside the component columns. ``extra`` is a further condition over
    both sides (per-request filters).

    The requests are written first and measured with one row per sky cell, as
    they meet the components; files tell little of that, since a wide cone
    repeats its request thousands of times. Small ones Spark broadcasts, which
    leaves the component scan unshuffled. Otherwise both sides are shuffled by
    catalogue and sky cell. Dense fields attract most requests, and the work grows
    with the product of both, so a crowded cell's components are dealt out in parts.
    """
    req = requests.select([F.col(c).alias(f"req_{c}") for c in requests.columns])
    centre = F.col("req_ra_deg"), F.col("req_dec_deg"), F.col("req_fov_deg")
    kept = F.struct(*req.columns)
    req = req.withColumns({"_zones": zones_touched(*centre[1:], zone_height_deg), "_cells": ra_cells_touched(*centre, ra_cells)})
    req = materialise(req, "request-cells")
    n_cells = F.size("_zones").cast("long") * F.size("_cells")
    n_bytes = req.agg(F.sum(n_cells * F.octet_length(F.to_json(kept)))).first()[0] or 0
    req = req.withColumn("req_zone", F.explode("_zones")).withColumn("req_cell", F.explode("_cells")).drop("_zones", "_cells")
    req = req.withColumns({"req_at": unit_vector(*centre[:2]), "req_reach": squared_chord(centre[2])})
    ra, dec = F.col("ra_deg"), F.col("dec_deg")
    comp = components.withColumns({"_zone": zone_of(dec, zone_height_deg), "_cell": ra_cell_of(ra, ra_cells), "_at": unit_vector(ra, dec)})
    comp, req = comp.withColumn("_part", F.lit(0)), req.withColumn("req_part", F.lit(0))
    if n_bytes > BROADCAST_BYTES:
        comp, req = _in_parts(comp, req)
        req = req.hint("merge")
    # Pairs are many, so trigonometry is done once per row and not once per pair.
    apart = [comp["_at"][axis] - req["req_at"][axis] for axis in "xyz"]
    cond = (
        (comp["gsm_id"] == req["req_catalogue_id"]) & (comp["_zone"] == req["req_zone"]) & (comp["_cell"] == req["req_cell"])
        & (comp["_part"] == req["req_part"])
        & (apart[0] * apart[0] + apart[1] * apart[1] + apart[2] * apart[2] <= req["req_reach"])
    )
    if extra is not None:
        cond = cond & extra
    return comp.join(req, cond).drop("_zone", "_cell", "_part", "_at", "req_zone", "req_cell", "req_part", "req_at", "req_reach")


def _in_parts(comp: DataFrame, req: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each component of a crowded cell one of the cell's parts, and each of its requests all of them."""
    here = comp.groupBy(F.col("gsm_id").alias("_of"), F.col("_zone").alias("_in_zone"), F.col("_cell").alias("_in_cell")).agg(F.count(F.lit(1)).alias("_n"))
    asked = req.groupBy("req_catalogue_id", "req_zone", "req_cell").agg(F.count(F.lit(1)).alias("_m"))
    both = here.join(asked, (F.col("_of") == F.col("req_catalogue_id")) & (F.col("_in_zone") == F.col("req_zone")) & (F.col("_in_cell") == F.col("req_cell")))
    parts = F.ceil(F.col("_n") * F.col("_m") / F.lit(PART_PAIRS)).cast("int")
    crowded = materialise(both.select("_of", "_in_zone", "_in_cell", parts.alias("_parts")).where("_parts > 1"), "crowded-cells")
    if crowded.isEmpty():
        return comp, req
    n_parts = F.coalesce("_parts", F.lit(1))
    own = F.pmod(F.xxhash64(*[comp[c] for c in comp.columns]), n_parts).cast("int")
    at = lambda *cell: [F.col(a) == F.col(b) for a, b in zip(("_of", "_in_zone", "_in_cell"), cell)]
    dealt = comp.join(crowded, at("gsm_id", "_zone", "_cell"), "left").withColumn("_part", own).select(*comp.columns)
    every = req.join(crowded, at("req_catalogue_id", "req_zone", "req_cell"), "left").withColumn("req_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
    return dealt, every.select(*req.columns)
