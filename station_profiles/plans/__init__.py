"""Whole jobs.  Each public ``*(spark, data_dir)`` function reads the tables
below ``data_dir`` and returns its result as a DataFrame."""
