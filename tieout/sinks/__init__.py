"""Report writers for Parquet tables, delimited text and workbooks."""
