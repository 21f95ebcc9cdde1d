"""Ordered and keyed data processing on Spark, in batch and on streams.

Subpackages:

* ``sources``   readers, message decoders and sinks
* ``functions`` column expressions (tokens, JSON checks, rendered messages)
* ``operators`` DataFrame-to-DataFrame operators (ranking, rolling frames,
  sessions, as-of enrichment, word counts, load and backfill steps)
* ``streaming`` Structured Streaming jobs and their state functions
* ``plans``     the named jobs, each a function of ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
