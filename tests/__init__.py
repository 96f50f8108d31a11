"""Tests for the lectern library."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
