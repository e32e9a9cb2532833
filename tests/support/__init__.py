"""Test data and brute-force reference implementations for computing expected results."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
