"""Runnable jobs. Each job takes ``(spark, source_dir)`` where ``source_dir`` holds
the clinical parquet tables, and returns a DataFrame. Jobs that must leave files
behind (exports, manifests, landed copies, streams) write under the lake root
of the session (see ``carelake.context``) and return what they wrote."""
