"""Find and remove passages that are near-duplicates of text in an earlier document."""

from lectern.llm.substrings.passages import (
    Similarity,
    remove_repeated_passages,
    repeated_passages,
)

__all__ = ["Similarity", "remove_repeated_passages", "repeated_passages"]
