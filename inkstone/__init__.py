"""inkstone: keyword search and catalog maintenance for multi-tenant document stores, on Spark.

The library turns raw writer feeds into inverted indexes, answers BM25 keyword searches as of a
chosen commit, keeps metadata and file catalogs consistent, and assembles and serves chunked
binary files. Every operation is a DataFrame transformation, so Catalyst plans it and the
cluster runs it; nothing is gathered on the Spark driver.

Layout:

* ``sources``   - table schemas, readers with schema checks.
* ``functions`` - column expressions: tokenizing, object keys, BM25, ordered scans.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - named jobs over a folder of input tables, ``job(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the feed, search and catalog jobs.
"""

__all__ = ["session"]
