"""trustscore: profile Spark tables and score how far they can be trusted.

The library is a set of functions from DataFrames to DataFrames. Profiles,
quality checks and scorecards are all built from Spark's own expressions, so
they run wherever the table lives and can be stored and queried like any
other table.

Subpackages:

* ``functions``  column expressions shared by every operator (percentages,
  half-up rounding, severities, penalty scores, date parsing, name tokens).
* ``operators``  the data work: column roles, profiles, quality checks,
  scoring, saved-run history, investigation queries, SQL guarding.
* ``sources``    readers and writers: Parquet folders, CSV uploads, JDBC,
  CSV export and the report store.
* ``plans``      end-to-end jobs that compose operators over a source folder.
* ``streaming``  Structured Streaming monitors over landing data.
"""

__version__ = "0.1.0"
