"""Tests for how the jobs' shuffle size, storage and memory usage scale with input size."""
