"""Writers: a versioned Parquet table store and publishing with documentation."""
