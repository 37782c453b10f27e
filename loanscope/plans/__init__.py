"""Runnable jobs: each takes a SparkSession and the folder of consolidated
tables and returns the job's result as a DataFrame."""
