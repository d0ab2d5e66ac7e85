"""clickrank: trending-item analytics for e-commerce clickstreams on Apache Spark.

The package ingests user-behaviour events (raw log lines, message-topic
records or a stored behaviour log), counts each item's page views over
sliding event-time windows and ranks the top items of every window, as
batch DataFrame jobs, Spark SQL and Structured Streaming jobs.

Layout:
    functions/  column expressions (line rule, window arithmetic, report text)
    sources/    readers and writers (stored tables, log files, topic records)
    operators/  DataFrame -> DataFrame building blocks (ingest, counts, ranking)
    plans/      end-to-end batch jobs that take paths and return results
    streaming/  Structured Streaming jobs with watermarks and checkpoints
"""

__version__ = "0.1.0"
