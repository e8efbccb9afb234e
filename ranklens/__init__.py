"""ranklens: Spark-native analytics over ranked preference lists.

Listeners export ranked "top" lists of artists, tracks and albums.  ranklens
cleans those raw exports into a Parquet star schema and answers questions
about them (leaderboards, long tails, shared lists, co-occurring artists,
positions, cross-list comparisons, data quality) with DataFrame operators
that Catalyst plans and Spark executes across a cluster.

Layout:
  functions/  column expressions (name normalisation, keys, play counts)
  sources/    raw readers, the warehouse store, result and serving stores
  operators/  generic ranked-list operators over DataFrames
  plans/      named analyses bound to the warehouse, batches and reports
  streaming/  Structured Streaming jobs over arriving export files
  jobs.py     one (spark, source_dir) entry point per named analysis
"""

__version__ = "0.1.0"
