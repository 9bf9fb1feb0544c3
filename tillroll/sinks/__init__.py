"""Writers for report files, SQL tables, Parquet tables and landing folders."""
