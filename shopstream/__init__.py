"""shopstream: e-commerce activity analytics on Apache Spark.

Product views, orders and a product-to-category map arrive as dropped files or
message-topic records. The package parses and validates them, keeps running
per-user baskets and per-product totals with Structured Streaming, and reports
the most viewed products, the most bought products and conversion rates, overall
and by category. Every operator is a plain function from DataFrames to
DataFrames built from Spark's own primitives.

Subpackages:
    sources    readers and writers: drop files, map files, topics, text, reports
    functions  column-level helpers: strict JSON codec, tokenizer, naming
    operators  batch operators: views, orders, rankings, reports, word counts
    streaming  Structured Streaming jobs with checkpoints and idempotent sinks
    plans      end-to-end jobs that take (spark, tables_dir) and return a result
"""

__version__ = "0.1.0"
