"""Pipelines that run multiple jobs in dependency order."""
