"""Readers and writers: raw tables, gzip CSV shards, Parquet tables and incremental ingest."""
