"""Viewership reports by talk, topic, speaker and channel."""
