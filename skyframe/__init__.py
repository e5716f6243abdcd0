"""skyframe: versioned sky-catalogue jobs on Apache Spark.

The package turns the work of a sky-catalogue service into DataFrame and
Structured Streaming jobs over Parquet tables:

* ``sources``   reading tables, raw CSV uploads and JSON metadata;
* ``functions`` column expressions (sphere geometry, lenient parsing, versions);
* ``operators`` DataFrame-to-DataFrame transforms (cone search, filters,
  validation, catalogue bookkeeping, pipeline requests);
* ``plans``     the named jobs and reports built from the operators;
* ``sinks``     exports (LSM CSV/ECSV, per-catalogue files, manifests, layout);
* ``streaming`` the continuous versions of the ingest and serving jobs.
"""

