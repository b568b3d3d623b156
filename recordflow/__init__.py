"""recordflow: batch record processing on Spark DataFrames.

Operators for traffic logs, text files, keyed records, wide-column cells, job
history and file-system listings.  Every operator takes and returns
DataFrames; Spark plans and runs all of the work.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
