"""postwave: batch and streaming analytics over social-post topics, built on Spark.

The library reads posts from a message topic (Kafka, or a folder of parquet files with
the same envelope columns), decodes JSON or delimited records, selects and counts
posts, and computes watermarked sliding-window aggregates. Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the same code
runs on a bounded table and on a Structured Streaming source.

Layout:

* ``postwave.sources``    reading topic tables, feed lines, keyword files, zone names
* ``postwave.functions``  column expressions: JSON decoding, times, hashtags, records
* ``postwave.operators``  DataFrame operators: filters, counts, windows, dedup, joins
* ``postwave.plans``      the named jobs, each a function of (spark, tables_dir)
* ``postwave.streaming``  streaming sources, sinks and long-running jobs
"""

__version__ = "0.1.0"
