"""Data quality checks for deliveries, the source table and the star schema, plus load previews."""
