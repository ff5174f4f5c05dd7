"""The monitoring store: Parquet tables partitioned by date."""
