"""Software-development analytics on Spark: commits, code reviews and contributors.

Every job takes a Spark session and a source, usually a directory of Parquet tables,
and returns a DataFrame. The README lists the jobs and shows how to run them.
"""

__version__ = "0.1.0"
