"""Reading and writing tables: CSV deliveries, Parquet layers, JDBC databases.

``files``        CSV scans that keep quoted text intact, Parquet replace and
                 partitioned writes, row counts observed during writes
``incremental``  exactly-once ingestion of newly delivered CSV files
``jdbc``         publishing tables to a database and reading query results
"""
