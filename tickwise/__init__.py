"""tickwise: market-ticker analytics on Spark.

Raw ticker frames, an exchange catalog, a tick topic and an expiring result
cache are turned into typed ticks, per-market window mean prices, log lines
and cache entries. Every job is a DataFrame transformation, so the same code
serves historical tables and Structured Streaming.
"""

__version__ = "0.1.0"
