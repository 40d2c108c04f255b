"""Order event sources: Parquet tables and a landing folder of CSV files."""
