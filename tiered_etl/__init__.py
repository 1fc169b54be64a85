"""Batch ETL on Spark: raw delivery files to quarantine, silver and gold tables.

Subpackages:
  functions  column expressions (exact decimals, UTC time parts, CSV fields)
  sources    readers and writers (bronze CSV, Parquet layers, run reports)
  operators  generic DataFrame operators (quality rules, latest version, marts,
             profiles, audit records, test-data synthesis)
  plans      the trip queries and the end-to-end jobs
  streaming  the same work on file and row streams
"""
