"""Predefined queries: functions that take a SparkSession and an input folder and return a DataFrame.

Each query applies operators or jobs to the input tables. Queries that write data use a new scratch
folder; to choose the output paths, call the underlying function in `tidegate.jobs` or `tidegate.streaming`.
"""

from datetime import date

# Default date for reports and pages.
REPORT_DAY = date(2026, 7, 17)
