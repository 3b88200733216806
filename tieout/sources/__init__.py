"""Input readers for Parquet tables, workbook directories and individual workbooks."""
