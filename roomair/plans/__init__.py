"""The named jobs.  Each is a function of ``(spark, data_dir)`` that reads the
tables of ``data_dir`` and returns its result as a DataFrame."""
