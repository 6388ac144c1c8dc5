"""Reading and writing tables: delivered Parquet, headed CSV, partitioned Parquet, workbook cells, the ledger."""
