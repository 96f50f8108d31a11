"""Speaker analytics: talk credits, co-speakers and name variants."""
