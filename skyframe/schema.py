"""Fixed table schemas of the catalogue store.

Nothing is inferred from data: every table has a declared ``StructType``.
Units live in the field metadata, which the ECSV export reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Component columns in the order used by files and exports.
COMPONENT_COLUMNS = [
    "component_id", "source_id", "epoch", "ra_deg", "dec_deg", "i_pol_jy",
    "a_arcsec", "b_arcsec", "pa_deg", "spec_idx", "log_spec_idx", "ref_freq_hz",
]

# Numeric component columns read from text.
NUMBER_COLUMNS = [
    "epoch", "ra_deg", "dec_deg", "i_pol_jy", "a_arcsec", "b_arcsec", "pa_deg", "ref_freq_hz",
]

# Fields an uploaded component must carry, in the order errors report them.
REQUIRED_FIELDS = ["component_id", "ra_deg", "dec_deg", "i_pol_jy", "ref_freq_hz"]

# Unit and description of each component column (for ECSV descriptors).
COMPONENT_UNITS = {
    "component_id": (None, "Unique component identifier"),
    "source_id": (None, "Identifier of the source the component belongs to"),
    "epoch": ("yr", "Epoch of the position"),
    "ra_deg": ("deg", "Right ascension (J2000)"),
    "dec_deg": ("deg", "Declination (J2000)"),
    "i_pol_jy": ("Jy", "Stokes I flux density at the reference frequency"),
    "a_arcsec": ("arcsec", "Gaussian major axis (FWHM)"),
    "b_arcsec": ("arcsec", "Gaussian minor axis (FWHM)"),
    "pa_deg": ("deg", "Gaussian position angle"),
    "spec_idx": (None, "Spectral index polynomial coefficients"),
    "log_spec_idx": (None, "True if the spectral coefficients are logarithmic"),
    "ref_freq_hz": ("Hz", "Reference frequency"),
}


def _field(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    unit, desc = COMPONENT_UNITS.get(name, (None, None))
    meta = {}
    if unit:
        meta["unit"] = unit
    if desc:
        meta["description"] = desc
    return T.StructField(name, dtype, nullable, meta)


_COMPONENT_BODY = [
    _field("component_id", T.StringType(), False),
    _field("source_id", T.StringType()),
    _field("epoch", T.DoubleType()),
    _field("ra_deg", T.DoubleType()),
    _field("dec_deg", T.DoubleType()),
    _field("i_pol_jy", T.DoubleType()),
    _field("a_arcsec", T.DoubleType()),
    _field("b_arcsec", T.DoubleType()),
    _field("pa_deg", T.DoubleType()),
    _field("spec_idx", T.ArrayType(T.DoubleType(), True)),
    _field("log_spec_idx", T.BooleanType()),
    _field("ref_freq_hz", T.DoubleType()),
]

COMPONENTS = T.StructType(
    [T.StructField("id", T.LongType(), False), T.StructField("gsm_id", T.LongType())] + _COMPONENT_BODY
)

STAGED_COMPONENTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("gsm_id", T.LongType()),
        T.StructField("upload_id", T.StringType(), False),
    ]
    + _COMPONENT_BODY
)

CATALOGUES = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("version", T.StringType()),
        T.StructField("catalogue_name", T.StringType(), False),
        T.StructField("upload_id", T.StringType(), False),
        T.StructField("staging", T.BooleanType(), False),
        T.StructField("uploaded_at", T.TimestampNTZType(), False),
        T.StructField("description", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("freq_min_hz", T.DoubleType()),
        T.StructField("freq_max_hz", T.DoubleType()),
    ]
)

# Catalogue columns that describe a catalogue (filterable metadata).
CATALOGUE_METADATA_COLUMNS = [
    "version", "catalogue_name", "uploaded_at", "description", "author",
    "reference", "notes", "freq_min_hz", "freq_max_hz",
]

UPLOAD_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType(), False),
        T.StructField("upload_id", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("message", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

UPLOAD_FILES = T.StructType(
    [
        T.StructField("upload_id", T.StringType(), False),
        T.StructField("file_idx", T.IntegerType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

UPLOAD_METADATA = T.StructType(
    [
        T.StructField("upload_id", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

FLOW_SOURCE = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("function", T.StringType()),
        T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
    ]
)

LSM_FLOWS = T.StructType(
    [
        T.StructField("flow_id", T.StringType(), False),
        T.StructField("pb_id", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("output_dir", T.StringType(), False),
        T.StructField("status", T.StringType()),
        T.StructField("sources", T.ArrayType(FLOW_SOURCE), False),
        T.StructField("revision", T.IntegerType(), False),
        T.StructField("written_at", T.TimestampNTZType(), False),
    ]
)

PROCESSING_BLOCKS = T.StructType(
    [T.StructField("pb_id", T.StringType(), False), T.StructField("eb_id", T.StringType(), False)]
)

# Table name -> schema, for the stored tables and the stream readers.
TABLES = {
    "catalogue_versions": CATALOGUES,
    "sky_components": COMPONENTS,
    "staged_components": STAGED_COMPONENTS,
    "upload_files": UPLOAD_FILES,
    "upload_metadata": UPLOAD_METADATA,
    "upload_events": UPLOAD_EVENTS,
    "lsm_flows": LSM_FLOWS,
    "processing_blocks": PROCESSING_BLOCKS,
}

# Upload task states, in lifecycle order.
TASK_STATES = ["pending", "uploading", "staged", "finalising", "completed", "failed"]

# Pipeline function that asks for a local sky model.
REQUEST_FUNCTION = "SkyCatalogue.RequestLocalSkyModel"
