"""Test suite for ledgerpost."""

import pytest

pytest.register_assert_rewrite("tests.support")
