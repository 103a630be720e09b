"""Reading inputs (Parquet tables, text with stable line ids, raw delimited
lines), writing text and folder outputs, and seeded synthetic tables."""
