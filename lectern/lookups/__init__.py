"""Search the talk collection with a single query or in batch from a request log."""
