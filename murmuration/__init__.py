"""murmuration: sentiment and trend analytics over streams of short public posts.

Every operator is a DataFrame transformation built from Spark's built-in
functions, so one definition serves batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
