"""Library test suite. ``TEST_DATA_DIR`` points to the directory of generated tables."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
