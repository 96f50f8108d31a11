"""Incremental updates to stored collections from new deliveries and responses."""
