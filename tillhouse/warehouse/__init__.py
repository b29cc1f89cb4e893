"""Build and maintain the star schema: cleaning, enrichment, surrogate keys, merges and data quality checks."""
