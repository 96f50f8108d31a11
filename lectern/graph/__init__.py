"""Graph analysis of the links between talks and between speakers."""
