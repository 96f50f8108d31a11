"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from lectern.llm.simhash.groups import drop_near_duplicates, near_duplicate_groups

__all__ = ["drop_near_duplicates", "near_duplicate_groups"]
