"""Search-ranking analytics for hotel impression logs, on Spark.

An impression is one hotel shown in one search. The package loads and validates impression logs, analyses
click and booking behaviour, builds features, and trains, evaluates and explains ranking models.
"""

__version__ = "0.1.0"
