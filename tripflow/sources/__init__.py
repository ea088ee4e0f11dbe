"""Readers and writers: Parquet tables, delimited trip files, a relational sink."""
