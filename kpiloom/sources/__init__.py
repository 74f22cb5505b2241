"""Raw-table schemas, validated reads, Parquet writes and versioned snapshot tables."""
