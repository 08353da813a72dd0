"""Analytics for Vietnamese property listings on Spark.

Listings are ingested from a document store via a topic into Bronze (raw JSON), then transformed
into Silver (typed and scored) and Gold (features, market metrics, trends). Gold feeds a price
model and outlier alerts.
"""

__version__ = "0.1.0"
