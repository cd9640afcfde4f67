"""Runnable jobs.  Each takes a SparkSession and the folder holding the input tables and
returns a DataFrame; jobs with outputs also write them below ``spark.checkpoint.dir``."""
