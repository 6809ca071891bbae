"""Whole jobs: each function takes a SparkSession and the folder holding the raw
tables, and returns the job's result as a DataFrame."""
