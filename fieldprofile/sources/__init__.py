"""Sources: column catalogs, Parquet directories, the session catalog and JDBC."""
