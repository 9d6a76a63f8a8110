"""Job-posting ingestion and labour-market analytics on Apache Spark.

The library has two data sources. A paginated search service returns *postings*, which are cleaned
and merged into a persistent table. A job board exports *listings* and their required skills.
"""

__version__ = "0.2.0"
