"""Runnable jobs. Each takes a SparkSession and the folder holding the extracts
(`<folder>/<table>.parquet`) and returns a DataFrame; run-date parameters have
defaults from the demonstration window."""
