"""vidpulse: snapshot analytics for video-channel statistics on Apache Spark.

The library keeps two dimensions (``channels``, ``videos``) and two append-only
series of cumulative counter readings (``video_snapshots``,
``channel_snapshots``), ingests landed API responses into them, and answers the
dashboard's questions for all channels at once: latest state, growth by hour of
day, engagement, posting cadence, comparisons and searchable, ranked catalogues.

Layout:

* ``sources``   typed scans, landed-response reading, CSV / JSON / JDBC exchange
* ``functions`` column expressions (duration parsing, counter coercion, labels)
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     whole jobs of ``(spark, root)`` that read the tables and compose
                the operators; each carries DuckDB SQL stating its result
* ``streaming`` Structured Streaming forms of the latest-reading, hourly-gain
                and collection jobs
"""

__version__ = "0.1.0"
