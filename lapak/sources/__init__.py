"""Readers and writers: Parquet snapshots, JSON documents, relational databases."""
