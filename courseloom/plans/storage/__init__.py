"""Transfer catalogue data between files, Parquet tables and databases."""
