"""eventlens: Spark-native analytics for nested e-commerce clickstream events.

Load daily JSON-lines exports into partitioned Parquet, then compute session and
revenue trends, channel mix, conversion funnels, period comparisons and anomaly
diagnoses with Spark's DataFrame and Structured Streaming APIs.
"""

__version__ = "0.1.0"
