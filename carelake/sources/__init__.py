"""Readers and writers: parquet tables, landed raw files, JSON payloads and exports."""
