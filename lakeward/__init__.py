"""lakeward: a Spark-native lake ingestion and file-catalog engine.

Entity records and API responses become raw JSON documents, SVG badges and
CSV run reports.  Every object gets a key, a byte size and a SHA-256, lands in
a zone of the lake, and is registered in a file catalog with an append-only
ingestion log.  All of it is expressed as DataFrame jobs so that it scales
from a laptop to a cluster.

Sub-packages:

* ``functions``  column expressions (checksums, stamps, URLs, JSON text)
* ``sources``    readers: catalog tables, delimited records, objects, HTTP
* ``operators``  DataFrame -> DataFrame building blocks (checks, merges,
                 rendering, audit, storage analytics)
* ``sinks``      writers for objects and run reports
* ``plans``      whole jobs: batch and API ingestion, atomic registration,
                 lake initialisation, catalog rebuild
* ``streaming``  Structured Streaming versions of the ingestion jobs
* ``jobs``       one ``(spark, tables_dir)`` entry point per query
"""

__version__ = "0.1.0"
