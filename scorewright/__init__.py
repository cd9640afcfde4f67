"""scorewright: player-score analytics on Spark.

Batch and streaming jobs over score events, token feeds, labelled exports and
database change feeds.  Every job is a plain function that composes Spark
DataFrame operations; see ``scorewright.plans`` for the runnable jobs.
"""

__version__ = "0.1.0"
