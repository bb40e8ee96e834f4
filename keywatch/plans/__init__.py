"""Runnable jobs. Each takes a Spark session and the folder holding the
stored tables (``<name>.parquet``), reads what it needs, runs the operators,
writes any tables it produces under the session's shared folder, and returns
its result as a DataFrame."""
