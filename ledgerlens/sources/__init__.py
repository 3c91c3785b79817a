"""Readers and writers: Parquet tables, JDBC tables and spreadsheet workbooks."""
