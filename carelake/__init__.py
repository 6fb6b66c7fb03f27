"""carelake: multi-site clinical data pipelines as Spark DataFrame jobs.

Sub-packages:

* ``functions``  column expressions (text cleanup, date parsing, ages, flags)
* ``sources``    readers and writers: parquet tables, landed CSV/JSON files, exports
* ``operators``  DataFrame -> DataFrame building blocks, grouped by domain
* ``plans``      runnable jobs of ``(spark, source_dir)`` and the end-to-end lake refresh
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
