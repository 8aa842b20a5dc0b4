"""pluvio: time-series feature engineering and next-hour rain classification on Spark.

Subpackages:
  sources    readers and writers for raw extracts, CSV lines, curated and processed tables
  operators  DataFrame-to-DataFrame steps (grid, interpolation, splits, features, selection)
  functions  column expressions (metrics, rolling moments, window-array calculators)
  plans      whole jobs that read the input tables and compose the operators
  streaming  Structured Streaming versions of the ingest and correction jobs
"""
