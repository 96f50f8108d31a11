"""Data quality checks that validate a delivery before loading."""
