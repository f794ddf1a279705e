"""Readers and writers: Parquet source folders, uploaded CSV lines, CSV files, JDBC, CSV export and stores."""
