"""tablelab: table and text analytics on Spark.

The package is organised by what a job needs:

- ``sources``: reading the raw tables, text formats (CSV, JSON, LIBSVM) and
  ingesting them into clean tables with quarantine.
- ``functions``: column expressions (exact rounding, stable split keys,
  label normalisation, calendar parts).
- ``operators``: DataFrame-to-DataFrame building blocks (cleaning,
  summaries, ranking, joins, features, text features, models, metrics).
- ``plans``: the end-to-end jobs, one function per question, each taking a
  session and the folder that holds the tables.
- ``streaming``: Structured Streaming versions of the message jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
