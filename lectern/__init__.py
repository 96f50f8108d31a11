"""Spark jobs for a catalogue of recorded talks, their speakers and their videos."""

__version__ = "0.1.0"
