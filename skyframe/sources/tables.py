"""Reading the catalogue store's Parquet tables.

A store is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of part files). Reads are lazy, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one table of the store in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet") -> DataFrame:
    """The table at ``path``; no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


class Tables:
    """The tables of one store folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def catalogues(self) -> DataFrame:
        return self["catalogue_versions"]

    @property
    def catalogue_ids(self) -> DataFrame:
        """Ids that catalogues have or had."""
        return self.catalogues.select("id")

    @property
    def components(self) -> DataFrame:
        return self["sky_components"]

    @property
    def staged(self) -> DataFrame:
        return self["staged_components"]

    @property
    def upload_files(self) -> DataFrame:
        return self["upload_files"]

    @property
    def upload_metadata(self) -> DataFrame:
        return self["upload_metadata"]

    @property
    def upload_events(self) -> DataFrame:
        return self["upload_events"]

    @property
    def flows(self) -> DataFrame:
        return self["lsm_flows"]

    @property
    def processing_blocks(self) -> DataFrame:
        return self["processing_blocks"]


def tables_of(spark: SparkSession, source) -> "Tables":
    """The tables behind ``source``: a folder path, or an object that already serves them (a store)."""
    return Tables(spark, source) if isinstance(source, str) else source
