"""Spherical geometry as Spark column expressions.

Positions are J2000 right ascension and declination in degrees. Distances are
great-circle (haversine) so that they stay exact for small radii, across the
RA 0/360 seam and at the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widening of the pruning bounds, so that only the exact test decides membership.
BOUND_SLACK_DEG = 1e-9


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def haversine(ra1, dec1, ra2, dec2) -> Column:
    """sin^2(d/2) of the great-circle distance d between two positions."""
    ra1, dec1, ra2, dec2 = _c(ra1), _c(dec1), _c(ra2), _c(dec2)
    s_dec = F.sin(F.radians(dec1 - dec2) / 2)
    s_ra = F.sin(F.radians(ra1 - ra2) / 2)
    return s_dec * s_dec + F.cos(F.radians(dec1)) * F.cos(F.radians(dec2)) * s_ra * s_ra


def separation_deg(ra1, dec1, ra2, dec2) -> Column:
    """Great-circle distance in degrees (NaN if any coordinate is NaN)."""
    h = haversine(ra1, dec1, ra2, dec2)
    return F.degrees(2 * F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0)))))


def valid_position(ra: Column, dec: Column) -> Column:
    """True for a position whose coordinates are both present and not NaN."""
    return ra.isNotNull() & dec.isNotNull() & ~F.isnan(ra) & ~F.isnan(dec)


def within(ra, dec, ra0, dec0, radius) -> Column:
    """Exact cone test: distance from (ra0, dec0) at most ``radius`` degrees.

    Works for per-row centres and radii. A radius of 180 or more keeps every
    valid position; a negative radius keeps nothing; NaN never matches.
    """
    ra, dec, ra0, dec0, radius = _c(ra), _c(dec), _c(ra0), _c(dec0), _c(radius)
    half = F.sin(F.radians(F.least(radius, F.lit(180.0))) / 2)
    exact = haversine(ra, dec, ra0, dec0) <= half * half
    return F.when(radius >= 180, valid_position(ra, dec)).otherwise(exact & (radius >= 0))


def unit_vector(ra: Column, dec: Column) -> Column:
    """The position as a point ``x, y, z`` on the unit sphere."""
    ra, dec = F.radians(ra), F.radians(dec)
    return F.struct((F.cos(dec) * F.cos(ra)).alias("x"), (F.cos(dec) * F.sin(ra)).alias("y"), F.sin(dec).alias("z"))


def squared_chord(radius: Column) -> Column:
    """Squared distance of unit vectors ``radius`` degrees apart; infinite from 180 on, where a cone takes every position."""
    half = F.sin(F.radians(radius) / 2)
    return F.when(radius >= 180, float("inf")).otherwise(4 * half * half)


def ra_intervals(ra0: float, dec0: float, radius: float) -> list[tuple[float, float]] | None:
    """RA intervals (within [0, 360]) that can hold points of a cone, or None if unbounded.

    The cone reaches RA offsets up to asin(sin r / cos dec0) while it holds no
    pole; otherwise every RA can match. Intervals crossing the seam are split.
    """
    if radius >= 90 or abs(dec0) + radius >= 90:
        return None
    half_width = math.degrees(math.asin(min(1.0, math.sin(math.radians(radius)) / math.cos(math.radians(dec0)))))
    half_width += BOUND_SLACK_DEG
    if half_width >= 180:
        return None
    centre = ra0 % 360.0
    lo, hi = centre - half_width, centre + half_width
    if lo < 0:
        return [(0.0, hi), (lo + 360.0, 360.0)]
    if hi > 360:
        return [(lo, 360.0), (0.0, hi - 360.0)]
    return [(lo, hi)]


def cone(ra: Column, dec: Column, ra0: float, dec0: float, radius: float) -> Column:
    """Cone predicate for a fixed centre: range bounds in front of the exact test.

    The declination band and RA intervals are plain comparisons, so Catalyst
    pushes them into the Parquet scan and skips row groups (and, on the
    clustered layout, whole files) before the trigonometry runs.
    """
    if radius < 0:
        return F.lit(False)
    if radius >= 180:
        return valid_position(ra, dec)
    lo = dec0 - radius - BOUND_SLACK_DEG
    hi = dec0 + radius + BOUND_SLACK_DEG
    pred = (dec >= lo) & (dec <= hi)
    intervals = ra_intervals(ra0, dec0, radius)
    if intervals is not None:
        ra_pred = None
        for a, b in intervals:
            part = (ra >= a) & (ra <= b)
            ra_pred = part if ra_pred is None else (ra_pred | part)
        pred = pred & ra_pred
    return pred & within(ra, dec, ra0, dec0, radius)


def zone_of(dec: Column, zone_height_deg: float) -> Column:
    """Declination zone number of a position (zones of equal height from -90)."""
    ok = dec.isNotNull() & ~F.isnan(dec)
    return F.when(ok, F.floor((dec + 90.0) / zone_height_deg).cast("int"))


def zones_touched(dec0: Column, radius: Column, zone_height_deg: float) -> Column:
    """Array of the zone numbers a cone of per-row centre and radius can touch."""
    ok = dec0.isNotNull() & radius.isNotNull() & ~F.isnan(dec0) & ~F.isnan(radius) & (radius >= 0)
    lo = F.greatest(dec0 - radius, F.lit(-90.0))
    hi = F.least(dec0 + radius, F.lit(90.0))
    return F.when(ok, F.sequence(zone_of(lo, zone_height_deg), zone_of(hi, zone_height_deg))).otherwise(
        F.array().cast("array<int>")
    )


def ra_cell_of(ra: Column, n_cells: int) -> Column:
    """Number of the cell that holds a right ascension; ``n_cells`` equal ones go round the sky from 0."""
    return F.pmod(F.floor(ra * n_cells / 360.0), F.lit(n_cells)).cast("int")


def ra_cells_touched(ra0: Column, dec0: Column, radius: Column, n_cells: int) -> Column:
    """Array of the RA cells that a cone of per-row centre and radius can touch; all of them if it holds a pole."""
    bounded = (radius < 90) & (F.abs(dec0) + radius < 90)
    reach = F.degrees(F.asin(F.least(F.sin(F.radians(radius)) / F.cos(F.radians(dec0)), F.lit(1.0)))) + BOUND_SLACK_DEG
    first = F.floor((ra0 - reach) * n_cells / 360.0)
    last = F.least(F.floor((ra0 + reach) * n_cells / 360.0), first + n_cells - 1)
    some = F.transform(F.sequence(first, last), lambda i: F.pmod(i, F.lit(n_cells)).cast("int"))
    return F.when(bounded, some).otherwise(F.sequence(F.lit(0), F.lit(n_cells - 1)))
