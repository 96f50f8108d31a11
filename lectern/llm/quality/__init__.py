"""Score document quality with attention over passages, trained on document-level labels."""

from lectern.llm.quality.classifier import (
    drop_low_quality,
    fit_quality_model,
    quality_scores,
)

__all__ = ["drop_low_quality", "fit_quality_model", "quality_scores"]
