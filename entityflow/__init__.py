"""entityflow: crawl, sync and analyse catalogues of tagged entities on Spark.

* ``sources``   read the stored tables, the record feed and landed responses.
* ``functions`` column expressions for tags and JSON documents.
* ``operators`` DataFrame-to-DataFrame steps: analytics, crawl, sync, quality.
* ``plans``     jobs that publish snapshots: syncs, refreshes, ingests, reports.
* ``streaming`` Structured Streaming versions of the feed and fetch jobs.
* ``jobs``      one entry point per query, ``(spark, folder) -> DataFrame``.
"""
