"""Writers: processed Parquet by run day, reject and summary CSV, JDBC
serving tables and catalog tables."""
