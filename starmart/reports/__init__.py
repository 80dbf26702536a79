"""Business reports with exact aggregates over the silver layer and the star schema."""
