"""Structured Streaming jobs that keep lake tables current as rows arrive.

Every job checkpoints its progress and state. Sinks written from
``foreachBatch`` go to one folder per micro-batch (``epoch=<id>``) in overwrite
mode, so a batch replayed after a restart replaces its own output and never
duplicates it.
"""
