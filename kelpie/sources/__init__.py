"""Readers and writers: landed Parquet tables, JSON documents, game text, CSV,
XML export and JDBC."""
