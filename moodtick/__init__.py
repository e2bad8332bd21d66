"""moodtick: hourly social-sentiment and crypto-market analytics on Apache Spark.

The package turns landed API payloads (tweets, forum posts, coin listings,
exchange candles and a tweet message stream) into scored, validated warehouse
tables and the hourly dashboard views built on them.  Every job is a Spark
DataFrame plan; lexicons and word lists are small broadcast tables or literal
maps, never driver-side loops over data.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
