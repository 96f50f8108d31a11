"""Models that are trained on the catalogue and applied to newer talks or to clients."""
