"""Readers and writers: parquet tables, delimited text, partitioned tables,
the state panel, GeoJSON shapes and JDBC databases."""
