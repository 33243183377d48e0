"""Spark DataFrame jobs for operational records.

Retail point of sale and checkout, hospital billing, film-festival reporting,
quiz grading and an assistant's command log, expressed as set-based batch and
streaming jobs.  Every public job takes DataFrames (or a folder of Parquet
tables) and returns a lazy DataFrame, so Catalyst plans the whole job.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
