"""Access-controlled cohort search on Spark.

The library loads staged exports into typed tables, cuts snapshots by following
links from chosen root rows, builds one searchable document per root row and
answers ranked searches, counts and facets restricted to the snapshots a user
may read. Every step is a DataFrame or Structured Streaming transformation.

Subpackages:

* ``sources``: table reads, staged-file parsing, loads and sinks.
* ``functions``: column-level helpers (tokens, cleaning, dates, paths).
* ``operators``: snapshots, indexing, access, search, aggregations, manifests.
* ``plans``: ready-made jobs over a dataset folder, one per report.
* ``streaming``: incremental versions of indexing, loads and policy upkeep.

``python -m cohortspark list`` shows the ready-made jobs and
``python -m cohortspark run JOB DATASET_DIR`` runs one.
"""

__version__ = "0.1.0"
