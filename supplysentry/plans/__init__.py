"""End-to-end jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` first; the remaining keyword
arguments are the job's parameters with their defaults.
"""

# Time at which the extracts were taken; the default run instant of the jobs.
SNAPSHOT_AS_OF = "2025-11-13T08:00:00+00:00"
# Default range of daily runs for the history jobs.
HISTORY_START = "2025-11-01"
HISTORY_END = "2025-11-30"
