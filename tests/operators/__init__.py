"""Tests comparing the operators with brute-force reference implementations."""
