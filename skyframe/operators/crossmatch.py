"""Nearest-neighbour matching of components across catalogues.

Positions become points on the unit sphere, and space is cut into cubes, so
that neither the poles nor the RA 0/360 seam need any care. A component visits
the at most eight cubes around it that can hold a match, and meets the others in
an equi-join on the cube. Small cubes are tried first: where sources are dense,
the nearest one is close, so that only the few components that found nothing
search the larger cubes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyframe.functions.sphere import separation_deg, valid_position
from skyframe.session import materialise

# Parts of the largest distance that are searched one after the other.
SEARCH_STEPS = (1 / 64, 1 / 8, 1)
# Distances below this many degrees count as none.
SAME_POSITION_DEG = 1e-9
AXES = ("x", "y", "z")


def _on_sphere(ra: Column, dec: Column) -> dict[str, Column]:
    """Coordinates of a position on the unit sphere."""
    ra, dec = F.radians(ra), F.radians(dec)
    return {"x": F.cos(dec) * F.cos(ra), "y": F.cos(dec) * F.sin(ra), "z": F.sin(dec)}


def nearest_in_other_catalogues(components: DataFrame, radius_deg: float) -> DataFrame:
    """For every component, the nearest one of another catalogue at most ``radius_deg`` away.

    Takes ``id, catalogue_name, component_id, ra_deg, dec_deg`` with unique ids
    and returns ``id, catalogue_name, component_id, match_id, match_catalogue,
    sep_arcsec``. Of equally near components the one with the lowest id counts.
    The last three columns are null if nothing is near enough, and for
    components without a valid position.
    """
    # One form for each position: RA 360 is 0, and at a pole RA has no meaning.
    ra = F.when(F.abs("dec_deg") == 90, 0.0).otherwise(F.pmod("ra_deg", F.lit(360.0)))
    rows = components.select("id", "catalogue_name", "component_id", ra.alias("ra_deg"), (F.col("dec_deg") + 0.0).alias("dec_deg"))
    valid = valid_position(F.col("ra_deg"), F.col("dec_deg"))
    rows = materialise(rows.withColumn("valid", F.coalesce(valid, F.lit(False))), "positions")
    # Of a catalogue's components at one position, only the first can be a match.
    places = rows.filter("valid").groupBy("catalogue_name", "ra_deg", "dec_deg").agg(F.min("id").alias("id"))
    places = materialise(places.select([F.col(c).alias(f"match_{c}") for c in places.columns]), "places")
    there = _on_sphere(F.col("match_ra_deg"), F.col("match_dec_deg"))

    names = ["id", "catalogue_name", "component_id"]
    open_rows, matched = rows.filter("valid"), []
    separation = separation_deg(F.col("ra_deg"), F.col("dec_deg"), F.col("match_ra_deg"), F.col("match_dec_deg"))
    for part in SEARCH_STEPS:
        limit = radius_deg * part
        reach = 2 * math.sin(math.radians(min(limit, 180.0)) / 2) + 1e-12
        side = 2 * reach
        visits = open_rows
        for axis, at in _on_sphere(F.col("ra_deg"), F.col("dec_deg")).items():
            visits = visits.withColumn(axis, F.explode(F.sequence(F.floor((at - reach) / side), F.floor((at + reach) / side))))
        cubes = places.select("*", *[F.floor(there[axis] / side).alias(axis) for axis in AXES])
        near = visits.join(cubes, list(AXES)).filter(F.col("catalogue_name") != F.col("match_catalogue_name"))
        near = near.withColumn("sep", separation).filter(F.col("sep") <= limit)
        near = near.withColumn("sep", F.when(F.col("sep") >= SAME_POSITION_DEG, F.col("sep")).otherwise(0.0))
        best = near.groupBy(*names).agg(F.min(F.struct("sep", "match_id", "match_catalogue_name")).alias("best"))
        found = materialise(best, "matches")
        matched.append(found.select(*names, "best.match_id", F.col("best.match_catalogue_name").alias("match_catalogue"), (F.col("best.sep") * 3600).alias("sep_arcsec")))
        open_rows = materialise(open_rows.join(found.select("id"), "id", "left_anti"), "unmatched")

    nothing = [F.lit(None).cast("long").alias("match_id"), F.lit(None).cast("string").alias("match_catalogue"), F.lit(None).cast("double").alias("sep_arcsec")]
    result = open_rows.select(*names, *nothing).unionAll(rows.filter("not valid").select(*names, *nothing))
    for part in matched:
        result = result.unionAll(part)
    return result
