"""Readers: landed tables, delimited and JSON Lines files, landing days,
processed Parquet days and serving tables over JDBC."""
