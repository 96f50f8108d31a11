"""Pipelines that merge new data into the stored collections and rebuild the served documents."""
