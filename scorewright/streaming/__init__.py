"""Structured Streaming jobs: continuous leaderboards, first events, ingestion stamps, the
live score monitor, continuous token assembly and the change-capture export.

Every job reads landed files as a stream, keeps its progress and state in a checkpoint
folder and resumes from it after a stop; ``trigger`` picks continuous processing
(``{"processingTime": "10 seconds"}``) or draining what has landed (``{"availableNow": True}``).
"""
