"""Detect benchmark contamination in a training corpus and drop contaminated documents."""

from lectern.llm.decontamination.matching import (
    benchmark_matches,
    drop_contaminated,
    longest_matches,
)

__all__ = ["benchmark_matches", "drop_contaminated", "longest_matches"]
