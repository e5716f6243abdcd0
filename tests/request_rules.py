"""Plain-Python statement of the request rules, for checking the Spark request jobs.

Reads the tables with DuckDB into Python rows and applies, request by request,
eligibility, validation, catalogue resolution, the cone and the filters.
"""

from __future__ import annotations

import math

import duckdb

from csv_rules import number

FUNCTION = "SkyCatalogue.RequestLocalSkyModel"
REQUIRED = ["catalogue_name", "ra_deg", "dec_deg", "fov_deg", "sub_path"]
PARAMS = set(REQUIRED) | {"version"}
CAT_TYPES = {"author": "text", "description": "text", "reference": "text", "notes": "text",
             "freq_min_hz": "num", "freq_max_hz": "num", "version": "text", "uploaded_at": "ts"}
COMP_TYPES = {"component_id": "text", "source_id": "text", "epoch": "num", "ra_deg": "num", "dec_deg": "num",
              "i_pol_jy": "num", "a_arcsec": "num", "b_arcsec": "num", "pa_deg": "num",
              "log_spec_idx": "bool", "ref_freq_hz": "num"}
OPS = {"eq", "ne", "gt", "gte", "lt", "lte", "contains", "startswith", "endswith", "in"}


def _rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _typed(kind, text):
    if kind == "num":
        return number(text)
    if kind == "bool":
        return text.lower() in ("true", "1", "yes")
    return text


def _cmp(a, b):
    """Spark ordering: NaN equals NaN and is above every number."""
    if isinstance(a, float) and isinstance(b, float):
        an, bn = math.isnan(a), math.isnan(b)
        if an or bn:
            return 0 if an and bn else (1 if an else -1)
    return (a > b) - (a < b)


def _like(value, pattern_kind, text):
    if value is None:
        return None
    import re
    body = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in text.lower())
    pat = {"contains": f".*{body}.*", "startswith": f"{body}.*", "endswith": f".*{body}"}[pattern_kind]
    return re.fullmatch(pat, str(value).lower(), re.S) is not None


def holds(kind, col_value, op, text):
    if op in ("contains", "startswith", "endswith"):
        return _like(col_value if not isinstance(col_value, bool) else str(col_value).lower(), op, text)
    if col_value is None:
        return None
    if op == "in":
        return any(_cmp(col_value, _typed(kind, x)) == 0 for x in text.split(",") if _typed(kind, x) is not None)
    v = _typed(kind, text)
    c = _cmp(col_value, v)
    return {"eq": c == 0, "ne": c != 0, "gt": c > 0, "gte": c >= 0, "lt": c < 0, "lte": c <= 0}[op]


def _split(key):
    return tuple(key.rsplit("__", 1)) if "__" in key else (key, "eq")


def _readable(kind, op, text):
    if kind not in ("num",) or op in ("contains", "startswith", "endswith"):
        return True
    if op == "in":
        return all(number(x) is not None for x in text.split(","))
    return number(text) is not None


def _version_key(v):
    import re
    if v is None or not re.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+", v):
        return None
    return tuple(int(x) for x in v.split("."))


def _inside(ra, dec, ra0, dec0, r):
    if ra is None or dec is None or math.isnan(ra) or math.isnan(dec):
        return False
    if r >= 180:
        return True
    rad = math.radians
    h = math.sin(rad(dec - dec0) / 2) ** 2 + math.cos(rad(dec)) * math.cos(rad(dec0)) * math.sin(rad(ra - ra0) / 2) ** 2
    return h <= math.sin(rad(r) / 2) ** 2 + 1e-15


def run(folder: str) -> dict:
    con = duckdb.connect()
    flows = _rows(con, f"SELECT * FROM '{folder}/lsm_flows.parquet'")
    blocks = {r["pb_id"]: r["eb_id"] for r in _rows(con, f"SELECT * FROM '{folder}/processing_blocks.parquet'")}
    cats = _rows(con, f"SELECT * FROM '{folder}/catalogue_versions.parquet'")
    comps = _rows(con, f"SELECT * FROM '{folder}/sky_components.parquet'")
    current = {}
    for f in flows:
        if f["flow_id"] not in current or f["revision"] > current[f["flow_id"]]["revision"]:
            current[f["flow_id"]] = f
    requests = []
    for f in current.values():
        if f["kind"] != "data-product" or f["status"] not in ("INITIALISED", "PENDING"):
            continue
        for pos, s in enumerate(f["sources"]):
            if s["function"] == FUNCTION:
                requests.append((f, pos, dict(s["parameters"])))
    out = {"validated": {}, "resolved": {}, "matches": set(), "counts": {}}
    seen_paths = {}
    for f, pos, p in sorted(requests, key=lambda x: (x[0]["flow_id"], x[1])):
        key = (f["flow_id"], pos)
        nums = {k: number(p.get(k)) for k in ("ra_deg", "dec_deg", "fov_deg")}
        sub = p.get("sub_path")
        dup = sub is not None and sub in seen_paths.setdefault(f["flow_id"], set())
        if sub is not None:
            seen_paths[f["flow_id"]].add(sub)
        if any(p.get(k) in (None, "") for k in REQUIRED):
            err = "missing_parameter"
        elif any(v is None for v in nums.values()):
            err = "bad_number"
        elif nums["fov_deg"] < 0:
            err = "bad_radius"
        elif sub.startswith("/") or ".." in sub.split("/") or dup:
            err = "bad_sub_path"
        elif f["pb_id"] not in blocks:
            err = "no_execution_block"
        else:
            err = None
        out["validated"][key] = err
        if err:
            out["counts"][key] = (err, None, None)
            continue
        filters = [(*_split(k), v) for k, v in p.items() if k not in PARAMS]
        cat_f = [x for x in filters if x[0] in CAT_TYPES and x[1] in OPS]
        comp_f = [x for x in filters if x[0] in COMP_TYPES and x[1] in OPS]
        bad = any(not _readable(CAT_TYPES[fl], op, v) for fl, op, v in cat_f) or \
            any(not _readable(COMP_TYPES[fl], op, v) for fl, op, v in comp_f)
        version = p["version"] if p.get("version") is not None else "latest"
        cand = [c for c in cats if not c["staging"] and c["catalogue_name"] == p["catalogue_name"]
                and (version == "latest" or c["version"] == version)
                and all(holds(CAT_TYPES[fl], c[fl], op, v) for fl, op, v in cat_f)]
        if version == "latest":
            valid = [c for c in cand if _version_key(c["version"]) is not None]
            cand = sorted(valid, key=lambda c: (_version_key(c["version"]), -c["id"]))[-1:]
        outcome = "bad_filter" if bad else "no_catalogue" if not cand else "multiple_catalogues" if len(cand) > 1 else "ok"
        cid = cand[0]["id"] if outcome == "ok" else None
        out["resolved"][key] = (outcome, cid)
        if outcome != "ok":
            out["counts"][key] = (outcome, None, None)
            continue
        n = 0
        for c in comps:
            if c["gsm_id"] != cid or not _inside(c["ra_deg"], c["dec_deg"], nums["ra_deg"], nums["dec_deg"], nums["fov_deg"]):
                continue
            if all(holds(COMP_TYPES[fl], c[fl], op, v) for fl, op, v in comp_f):
                out["matches"].add((f["flow_id"], pos, c["id"]))
                n += 1
        out["counts"][key] = (None, cid, n)
    return out
