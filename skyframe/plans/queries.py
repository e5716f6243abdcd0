"""Interactive query reports over the published store.

Each function takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults are the standard report settings, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from skyframe.operators import catalogues as cat_ops
from skyframe.operators.cone import cone_filter, cone_search, cones_search
from skyframe.operators.filters import FieldFilter, apply_filters, parse_filters, select_fields
from skyframe.sources.tables import Tables, tables_of

# Centre of the deep southern field that most reports look at.
DEEP_FIELD = (150.3125, -31.1875)


def cone_search_report(spark: SparkSession, tables_dir: str, ra: float = DEEP_FIELD[0],
                       dec: float = DEEP_FIELD[1], radius: float = 1.5) -> DataFrame:
    """Every stored component within ``radius`` degrees of (ra, dec), any catalogue, with its distance."""
    t = tables_of(spark, tables_dir)
    rows = cone_search(t.components.select("id", "gsm_id", "component_id", "ra_deg", "dec_deg"), ra, dec, radius)
    return rows.select("id", "gsm_id", "component_id", "ra_deg", "dec_deg", "sep_deg")


# Cones across the RA seam, around both poles and over the whole sky: (cone_no, ra, dec, radius).
EDGE_CONES = [
    (1, 0.0, 10.5, 3.0), (2, 359.9, 12.0, 1.0), (3, 0.0, 90.0, 2.0), (4, 180.0, -89.9, 0.5), (5, 45.0, 0.0, 180.0),
]


def cone_search_edges(spark: SparkSession, tables_dir: str, cones=None) -> DataFrame:
    """Cone searches over the RA 0/360 seam, at the poles and over the whole sky."""
    t = tables_of(spark, tables_dir)
    rows = cones_search(t.components.select("id", "ra_deg", "dec_deg"), cones or EDGE_CONES)
    return rows.select(F.col("cone_no").cast("int"), "id", "ra_deg", "dec_deg")


def select_fields_report(spark: SparkSession, tables_dir: str, catalogue_id: int = 22,
                         fields: str = "ra_deg,component_id,no_such_column,i_pol_jy") -> DataFrame:
    """A catalogue's components projected onto the named columns, in the order named."""
    t = tables_of(spark, tables_dir)
    return select_fields(t.components.filter(F.col("gsm_id") == catalogue_id), fields)


def filter_compare_report(spark: SparkSession, tables_dir: str,
                          filters: dict[str, str] | None = None) -> DataFrame:
    """Components passing comparisons on their columns (default: catalogue 14, pa_deg < 50)."""
    t = tables_of(spark, tables_dir)
    rows = apply_filters(t.components, parse_filters(filters or {"gsm_id": "14", "pa_deg__lt": "50"}))
    return rows.select("id", "component_id", "pa_deg")


# Filters of the combined-filter report; foo__bar is unknown and skipped.
COMBINED_FILTERS = {
    "gsm_id": "14", "i_pol_jy__gte": "0.2", "i_pol_jy__lt": "0.5", "log_spec_idx": "no",
    "source_id__startswith": "j09", "foo__bar": "1",
}


def filter_combined_report(spark: SparkSession, tables_dir: str,
                           filters: dict[str, str] | None = None) -> DataFrame:
    """Components passing several ANDed filters with typed values; unknown filters skipped."""
    t = tables_of(spark, tables_dir)
    rows = apply_filters(t.components, parse_filters(filters or COMBINED_FILTERS))
    return rows.select("id", "component_id", "source_id", "i_pol_jy")


def filter_text_report(spark: SparkSession, tables_dir: str, field: str = "author", op: str = "contains",
                       value: str = "team") -> DataFrame:
    """Catalogue versions whose text field contains / starts / ends with a value, ignoring case."""
    t = tables_of(spark, tables_dir)
    rows = apply_filters(t.catalogues, [FieldFilter(field, op, value)])
    return rows.select("id", "catalogue_name", "author")


def filter_in_report(spark: SparkSession, tables_dir: str,
                     names: str = "rcal_patch,UPLOAD, field:east") -> DataFrame:
    """Catalogue versions whose name is in a comma-separated list (items not trimmed)."""
    t = tables_of(spark, tables_dir)
    rows = apply_filters(t.catalogues, [FieldFilter("catalogue_name", "in", names)])
    return rows.select("id", "catalogue_name", "version")


def catalogue_version_range(spark: SparkSession, tables_dir: str, low: str = "0.2",
                            high: str = "3.0") -> DataFrame:
    """Catalogue versions between two text bounds, compared as text; staged rows included."""
    t = tables_of(spark, tables_dir)
    rows = apply_filters(t.catalogues, [FieldFilter("version", "gte", low), FieldFilter("version", "lte", high)])
    return rows.select("id", "catalogue_name", "version")


def search_catalogues_report(spark: SparkSession, tables_dir: str,
                             filters: dict[str, str] | None = None, sort: str = "-uploaded_at",
                             limit: int = 100) -> DataFrame:
    """Metadata search with sort, limit and ``pos``; staged versions included."""
    t = tables_of(spark, tables_dir)
    rows = cat_ops.search_catalogues(t.catalogues, parse_filters(filters or {"version__gt": "0.8"}), sort, limit)
    return rows.select(F.col("pos").cast("int"), "id", "catalogue_name", "version", "uploaded_at")


def catalogue_by_id_report(spark: SparkSession, tables_dir: str, catalogue_id: int = 14) -> DataFrame:
    """One catalogue version's row by id; an unknown id raises."""
    return cat_ops.catalogue_by_id(tables_of(spark, tables_dir).catalogues, catalogue_id)


def list_components_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every component with its catalogue's name, version and author."""
    t = tables_of(spark, tables_dir)
    rows = cat_ops.list_components(
        t.components.select("id", "gsm_id", "component_id", "ra_deg", "dec_deg", "i_pol_jy"), t.catalogues
    )
    return rows.select("id", "component_id", "ra_deg", "dec_deg", "i_pol_jy", "catalogue_name", "version", "author")


def latest_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numerically highest published version of each catalogue name."""
    return cat_ops.latest_per_name(tables_of(spark, tables_dir).catalogues)


def next_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version each catalogue name would get at its next commit."""
    return cat_ops.next_versions(tables_of(spark, tables_dir).catalogues)


def cone_counts_per_catalogue(spark: SparkSession, tables_dir: str, ra: float = DEEP_FIELD[0],
                              dec: float = DEEP_FIELD[1], radius: float = 6.0) -> DataFrame:
    """Per published catalogue version: components in the cone and their largest non-NaN flux."""
    t = tables_of(spark, tables_dir)
    inside = cone_filter(t.components.select("gsm_id", "ra_deg", "dec_deg", "i_pol_jy"), ra, dec, radius)
    counts = inside.groupBy("gsm_id").agg(
        F.count(F.lit(1)).alias("n_in_cone"),
        F.max(F.when(~F.isnan("i_pol_jy"), F.col("i_pol_jy"))).alias("max_flux"),
    )
    pub = cat_ops.published(t.catalogues).select(
        F.col("id").alias("catalogue_id"), "catalogue_name", "version"
    )
    joined = pub.join(counts, pub["catalogue_id"] == counts["gsm_id"], "left")
    return joined.select(
        "catalogue_id", "catalogue_name", "version",
        F.coalesce("n_in_cone", F.lit(0)).cast("long").alias("n_in_cone"), "max_flux",
    )




# ---------------------------------------------------------------------------
# SQL (DuckDB) stating what the reports above return, over views
# named like the tables.
# ---------------------------------------------------------------------------

def cone_sql(ra: float, dec: float, radius: float, ra_col: str = "ra_deg", dec_col: str = "dec_deg") -> str:
    """SQL predicate: position within ``radius`` degrees (great circle) of (ra, dec); NaN never matches."""
    valid = f"isfinite({ra_col}) AND isfinite({dec_col})"
    if radius >= 180:
        return f"({valid})"
    hav = (f"pow(sin(radians({dec_col} - ({dec})) / 2), 2) + cos(radians({dec_col})) * cos(radians({dec})) "
           f"* pow(sin(radians({ra_col} - ({ra})) / 2), 2)")
    return f"({valid} AND {hav} <= pow(sin(radians({radius}) / 2), 2))"


def sep_sql(ra: float, dec: float) -> str:
    hav = (f"pow(sin(radians(dec_deg - ({dec})) / 2), 2) + cos(radians(dec_deg)) * cos(radians({dec})) "
           f"* pow(sin(radians(ra_deg - ({ra})) / 2), 2)")
    return f"degrees(2 * asin(sqrt(least(1.0, greatest(0.0, {hav})))))"


VALID_VERSION_SQL = r"regexp_full_match(version, '[0-9]+\.[0-9]+\.[0-9]+')"
VERSION_ORDER_DESC_SQL = (
    "CAST(split_part(version, '.', 1) AS DECIMAL(38,0)) DESC, CAST(split_part(version, '.', 2) AS DECIMAL(38,0)) DESC, "
    "CAST(split_part(version, '.', 3) AS DECIMAL(38,0)) DESC, id"
)


def latest_catalogue_sql(name: str) -> str:
    """SQL for the published catalogue row with the highest valid version of ``name``."""
    return (f"SELECT * FROM catalogue_versions WHERE NOT staging AND catalogue_name = '{name}' "
            f"AND {VALID_VERSION_SQL} ORDER BY {VERSION_ORDER_DESC_SQL} LIMIT 1")


CONE_SEARCH_SQL = f"""
SELECT id, gsm_id, component_id, ra_deg, dec_deg, {sep_sql(*DEEP_FIELD)} AS sep_deg
FROM sky_components WHERE {cone_sql(DEEP_FIELD[0], DEEP_FIELD[1], 1.5)}
"""

CONE_SEARCH_EDGES_SQL = " UNION ALL ".join(
    f"SELECT CAST({n} AS INTEGER) AS cone_no, id, ra_deg, dec_deg FROM sky_components WHERE {cone_sql(ra, dec, r)}"
    for n, ra, dec, r in EDGE_CONES
)

LOCAL_SKY_MODEL_SQL = f"""
WITH cat AS ({latest_catalogue_sql('deep_field_south')}),
rows AS (
  SELECT s.*, c.catalogue_name, c.version FROM sky_components s JOIN cat c ON s.gsm_id = c.id
  WHERE {cone_sql(DEEP_FIELD[0], DEEP_FIELD[1], 3.0, 's.ra_deg', 's.dec_deg')} AND s.i_pol_jy >= 0.5)
SELECT CAST(row_number() OVER (ORDER BY i_pol_jy DESC NULLS FIRST, id) AS INTEGER) AS rank, id, component_id,
       ra_deg, dec_deg, i_pol_jy, pa_deg, spec_idx, catalogue_name, version
FROM rows
"""

LOCAL_SKY_MODEL_ALL_VERSIONS_SQL = f"""
SELECT s.id, s.component_id, s.ra_deg, s.dec_deg, s.i_pol_jy, c.catalogue_name, c.version, c.author
FROM sky_components s JOIN catalogue_versions c ON s.gsm_id = c.id
WHERE NOT c.staging AND c.catalogue_name = 'lowband_allsky' AND {cone_sql(45.0, 3.0, 5.0, 's.ra_deg', 's.dec_deg')}
"""

LOCAL_SKY_MODEL_BY_VERSION_SQL = f"""
SELECT s.id, s.component_id, s.ra_deg, s.dec_deg, s.pa_deg, s.a_arcsec, c.version
FROM sky_components s JOIN catalogue_versions c ON s.gsm_id = c.id
WHERE NOT c.staging AND c.catalogue_name = 'field:east' AND c.version = '0.1.0' AND c.author ILIKE '%group%'
  AND s.pa_deg < 50 AND s.a_arcsec > 20 AND {cone_sql(0.0, 10.5, 4.0, 's.ra_deg', 's.dec_deg')}
"""

TOP_K_BRIGHTEST_SQL = f"""
WITH cat AS ({latest_catalogue_sql('Ångström_nord')})
SELECT CAST(row_number() OVER (ORDER BY s.i_pol_jy DESC NULLS FIRST, s.id) AS INTEGER) AS rank,
       s.id, s.component_id, s.i_pol_jy, s.dec_deg
FROM sky_components s JOIN cat c ON s.gsm_id = c.id
WHERE {cone_sql(0.0, 90.0, 10.0, 's.ra_deg', 's.dec_deg')}
ORDER BY s.i_pol_jy DESC NULLS FIRST, s.id LIMIT 50
"""

PAGINATE_SQL = f"""
WITH r AS (
  SELECT s.id, s.component_id FROM sky_components s JOIN catalogue_versions c ON s.gsm_id = c.id
  WHERE c.id = 13 AND NOT c.staging AND {cone_sql(DEEP_FIELD[0], DEEP_FIELD[1], 2.0, 's.ra_deg', 's.dec_deg')}),
n AS (SELECT count(*) AS total_count FROM r),
p AS (SELECT row_number() OVER (ORDER BY id) AS pos, id, component_id FROM r)
SELECT CAST(pos AS BIGINT) AS pos, id, component_id, CAST(total_count AS BIGINT) AS total_count,
       CAST(greatest(1, ceil(total_count / 50.0)) AS BIGINT) AS total_pages
FROM p, n WHERE pos BETWEEN 101 AND 150
"""

SORT_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY i_pol_jy DESC NULLS FIRST, pa_deg ASC NULLS LAST, id) AS BIGINT) AS pos,
       id, i_pol_jy, pa_deg
FROM sky_components WHERE gsm_id = 22
"""

SELECT_FIELDS_SQL = "SELECT ra_deg, component_id, i_pol_jy FROM sky_components WHERE gsm_id = 22"

FILTER_COMPARE_SQL = "SELECT id, component_id, pa_deg FROM sky_components WHERE gsm_id = 14 AND pa_deg < 50"

FILTER_COMBINED_SQL = """
SELECT id, component_id, source_id, i_pol_jy FROM sky_components
WHERE gsm_id = 14 AND i_pol_jy >= 0.2 AND i_pol_jy < 0.5 AND log_spec_idx = false AND source_id ILIKE 'j09%'
"""

FILTER_TEXT_SQL = "SELECT id, catalogue_name, author FROM catalogue_versions WHERE author ILIKE '%team%'"

FILTER_IN_SQL = """
SELECT id, catalogue_name, version FROM catalogue_versions
WHERE catalogue_name IN ('rcal_patch', 'UPLOAD', ' field:east')
"""

CATALOGUE_VERSION_RANGE_SQL = """
SELECT id, catalogue_name, version FROM catalogue_versions WHERE version >= '0.2' AND version <= '3.0'
"""

SEARCH_CATALOGUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY uploaded_at DESC NULLS FIRST, id) AS INTEGER) AS pos,
       id, catalogue_name, version, uploaded_at
FROM catalogue_versions WHERE version > '0.8'
ORDER BY uploaded_at DESC NULLS FIRST, id LIMIT 100
"""

CATALOGUE_BY_ID_SQL = "SELECT * FROM catalogue_versions WHERE id = 14"

LIST_COMPONENTS_SQL = """
SELECT s.id, s.component_id, s.ra_deg, s.dec_deg, s.i_pol_jy, c.catalogue_name, c.version, c.author
FROM sky_components s JOIN catalogue_versions c ON s.gsm_id = c.id
"""

LATEST_VERSION_SQL = f"""
SELECT catalogue_name, id AS catalogue_id, version FROM (
  SELECT *, row_number() OVER (PARTITION BY catalogue_name ORDER BY {VERSION_ORDER_DESC_SQL}) AS r
  FROM catalogue_versions WHERE NOT staging AND {VALID_VERSION_SQL}) WHERE r = 1
"""

NEXT_VERSION_SQL = f"""
WITH best AS (
  SELECT catalogue_name, version,
         CAST(split_part(version, '.', 1) AS DECIMAL(38,0)) AS ma, CAST(split_part(version, '.', 2) AS DECIMAL(38,0)) AS mi,
         CAST(split_part(version, '.', 3) AS DECIMAL(38,0)) AS pa,
         row_number() OVER (PARTITION BY catalogue_name ORDER BY {VERSION_ORDER_DESC_SQL}) AS r
  FROM catalogue_versions WHERE {VALID_VERSION_SQL}),
names AS (SELECT DISTINCT catalogue_name FROM catalogue_versions)
SELECT n.catalogue_name, b.version AS latest_version,
       CASE WHEN b.version IS NULL THEN '0.1.0'
            ELSE CAST(b.ma AS VARCHAR) || '.' || CAST(b.mi + 1 AS VARCHAR) || '.' || CAST(b.pa AS VARCHAR) END AS next_version
FROM names n LEFT JOIN best b ON n.catalogue_name = b.catalogue_name AND b.r = 1
"""

CONE_COUNTS_PER_CATALOGUE_SQL = f"""
SELECT c.id AS catalogue_id, c.catalogue_name, c.version, count(s.id) AS n_in_cone,
       max(CASE WHEN isfinite(s.i_pol_jy) OR s.i_pol_jy = 'Infinity' THEN s.i_pol_jy END) AS max_flux
FROM catalogue_versions c LEFT JOIN sky_components s
  ON s.gsm_id = c.id AND {cone_sql(DEEP_FIELD[0], DEEP_FIELD[1], 6.0, 's.ra_deg', 's.dec_deg')}
WHERE NOT c.staging
GROUP BY c.id, c.catalogue_name, c.version
"""
