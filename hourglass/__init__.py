"""hourglass: time-tracking analytics on Apache Spark.

Time-tracker CSV exports are typed into one canonical entry table and turned
into audit reports (leaders, effort shares, monthly effort, ranked hours and a
phase timeline) plus data-quality, per-account and streaming jobs.  Every
report is a function from DataFrame to DataFrame built from Spark's own
expressions, so the same code serves one person's log or an organisation's
whole history.
"""

__version__ = "0.1.0"
