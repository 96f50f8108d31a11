"""Replace PII and secrets with surrogates, using only built-in DataFrame functions."""

from lectern.llm.privacy.replacement import replace_with_surrogates

__all__ = ["replace_with_surrogates"]
