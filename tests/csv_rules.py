"""Plain-Python statement of the CSV audit and scan rules, for checking the Spark jobs.

It reads one file at a time with the standard library's strict CSV reader and
applies the fault order of the audit; the Spark jobs must agree with it file
by file and record by record.
"""

from __future__ import annotations

import csv
import io
import json
import math
import re

COMPONENT_COLUMNS = [
    "component_id", "source_id", "epoch", "ra_deg", "dec_deg", "i_pol_jy",
    "a_arcsec", "b_arcsec", "pa_deg", "spec_idx", "log_spec_idx", "ref_freq_hz",
]


def _records(text: str):
    """(first physical line, fields) of every record, or raise csv.Error."""
    out = []
    reader = csv.reader(io.StringIO(text, newline=""), strict=True)
    start = 1
    while True:
        try:
            row = next(reader)
        except StopIteration:
            break
        out.append((start, row))
        start = reader.line_num + 1
    return out


def audit(content: bytes) -> tuple[str | None, list]:
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", []
    try:
        recs = _records(text)
    except csv.Error:
        return "bad_quoting", []
    if recs:
        n = len(recs[0][1])
        for line, row in recs:
            if len(row) != n:
                return "field_count", [line]
    if not content:
        return "empty", []
    if len(recs) <= 1:
        return "no_data", []
    if all(h.strip() == "" for h in recs[0][1]):
        return "blank_header", []
    return None, recs


def scan(content: bytes) -> list[dict]:
    fault, recs = audit(content)
    if fault:
        return []
    header = recs[0][1]
    rows = []
    for i, (_, row) in enumerate(recs[1:], start=1):
        rec = {"row_num": i}
        for c in COMPONENT_COLUMNS:
            rec[c] = row[header.index(c)] if c in header else None
        rows.append(rec)
    return rows


# ---------------------------------------------------------------------------
# Typing and validation, record by record
# ---------------------------------------------------------------------------


NUMBER_COLUMNS = ["epoch", "ra_deg", "dec_deg", "i_pol_jy", "a_arcsec", "b_arcsec", "pa_deg", "ref_freq_hz"]
REQUIRED = ["component_id", "ra_deg", "dec_deg", "i_pol_jy", "ref_freq_hz"]
_ASCII_NUMBER = re.compile(r"\s*[+-]?(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?\s*|\s*[+-]?(nan|inf|infinity)\s*", re.I)


def number(text):
    if text is None or not _ASCII_NUMBER.fullmatch(text):
        return None
    try:
        return float(text)
    except ValueError:
        return None


def spectral(text):
    if text is None:
        return None
    s = text.strip()
    if s == "":
        return None
    if s.startswith("[") and s.endswith("]"):
        return [number(x) for x in s[1:-1].split(",")]
    v = number(s)
    return None if v is None else [v]


def normalise(rec):
    out = {"component_id": rec["component_id"], "source_id": rec["source_id"]}
    for c in NUMBER_COLUMNS:
        out[c] = number(rec[c])
    out["spec_idx"] = spectral(rec["spec_idx"])
    v = rec["log_spec_idx"]
    out["log_spec_idx"] = None if v is None else v.lower() in ("true", "1", "yes")
    return out


def report(records):
    """records: list of (upload_id, file_idx, row_num, typed dict). Returns {(u, f, r): (rule, field)}."""
    seen = {}
    errors = {}
    for u, f, r, rec in sorted(records, key=lambda x: (x[0], x[1], x[2])):
        cid = rec["component_id"]
        dup = False
        if cid is not None:
            if (u, cid) in seen:
                dup = True
            else:
                seen[(u, cid)] = (f, r)
        missing = [x for x in REQUIRED if rec[x] is None or (x == "component_id" and rec[x] == "")]
        bad = [x for x, lo, hi in (("ra_deg", 0, 360), ("dec_deg", -90, 90))
               if rec[x] is not None and (math.isnan(rec[x]) or not lo <= rec[x] <= hi)]
        if dup:
            errors[(u, f, r)] = ("duplicate", None)
        elif missing:
            errors[(u, f, r)] = ("required", missing[0])
        elif bad:
            errors[(u, f, r)] = ("range", bad[0])
        elif rec["spec_idx"] is not None and len(rec["spec_idx"]) > 5:
            errors[(u, f, r)] = ("spec_length", None)
    return errors


def metadata(content: bytes):
    """(error, catalogue_name, description, author, reference, notes, freq_min_hz, freq_max_hz)."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return ("not_utf8",) + (None,) * 7
    try:
        obj = json.loads(text)
    except ValueError:
        return ("bad_json",) + (None,) * 7
    if not isinstance(obj, dict):
        return ("bad_json",) + (None,) * 7
    freqs = []
    for k in ("freq_min_hz", "freq_max_hz"):
        v = obj.get(k)
        if v is None or v == "":
            freqs.append(None)
            continue
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            f = float(v)
        elif isinstance(v, str) and v.strip() == "":
            freqs.append(None)
            continue
        else:
            f = number(v) if isinstance(v, str) else None
            if f is None:
                return ("bad_frequency",) + (None,) * 7
        freqs.append(None if f == 0 else f)
    name = obj.get("catalogue_name")
    name = "UPLOAD" if name is None else str(name).strip()
    texts = [("" if obj.get(k) is None else str(obj.get(k)).strip()) for k in ("description", "author", "reference", "notes")]
    return (None, name, *texts, *freqs)
