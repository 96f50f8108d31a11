"""Nested talk and speaker documents in the lookup service's storage format."""
