"""Spark-native lake for country-level development indicators.

Raw API pages and relational snapshots land in a raw zone, are cleaned into
trusted observation rows, and are summarised into refined statistics, series
reports and regression predictions. Every operator is a DataFrame-to-DataFrame
function; the jobs in :mod:`indicator_lake.plans` chain them over a lake root.
"""

__version__ = "0.1.0"
