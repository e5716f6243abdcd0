"""Version comparison and flux prediction against plain readings of their rules, and strict metadata."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from conftest import data_dir
from skyframe.plans.surveys import COMPARED, compare_versions, flux_at
from skyframe.sources.tables import Tables


def test_flux_follows_the_spectrum(spark):
    rows = [
        (1, 2.0, [-0.7, None, 0.1], True, 300e6), (2, 2.0, [0.5, float("nan"), 1.0], False, 300e6), (3, 2.0, [0.5], None, 300e6),
        (4, 2.0, [], True, None), (5, 2.0, None, True, -1.0), (6, 2.0, [1.0], True, 0.0), (7, None, [1.0], True, 1e8),
        (8, float("nan"), [1.0], True, 1e8), (9, -3.0, [1.0, 2.0], True, 150e6), (10, 1.0, [1.0], False, float("nan")),
    ]
    df = spark.createDataFrame(rows, "id long, i_pol_jy double, spec_idx array<double>, log_spec_idx boolean, ref_freq_hz double")
    got = {r.id: r.f for r in df.select("id", flux_at(150e6).alias("f")).collect()}
    g = math.log10(0.5)
    want = {1: 2 * 0.5 ** (-0.7 + 0.1 * g * g), 2: 2 + 0.5 * -0.5 + 1.0 * (-0.5) ** 3, 3: 1.75, 4: 2.0, 5: 2.0, 9: -3.0}
    assert all(math.isclose(got[i], v) for i, v in want.items())
    assert got[6] is None and got[7] is None and got[10] is None and math.isnan(got[8])


def test_versions_differ_as_their_rows_do(spark):
    folder = data_dir("sf0.001")
    t = Tables(spark, folder)
    number = lambda v: tuple(map(int, v.split(".")))
    cats = [c for c in t.catalogues.filter(~F.col("staging")).collect() if c.version and c.version.replace(".", "").isdigit()]
    held = {}
    for r in t.components.orderBy("id").collect():
        held.setdefault(r.gsm_id, {}).setdefault(r.component_id, r)
    want = set()
    for new in cats:
        lower = [c for c in cats if c.catalogue_name == new.catalogue_name and number(c.version) < number(new.version)]
        if not lower:
            continue
        a, b = held.get(new.id, {}), held.get(max(lower, key=lambda c: number(c.version)).id, {})
        for i in a.keys() | b.keys():
            columns = tuple(c for c in COMPARED if repr(a[i][c]) != repr(b[i][c])) if i in a and i in b else ()
            if columns or (i in a) != (i in b):
                want.add((new.catalogue_name, new.version, i, "changed" if columns else "added" if i in a else "removed", columns))
    got = compare_versions(spark, folder).drop("previous_version").collect()
    assert want and {(*r[:4], tuple(r.changed_columns)) for r in got} == want and len(got) == len(want)
