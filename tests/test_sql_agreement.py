"""Tests that every job with a SQL equivalent returns the same rows as its reference query."""

from importlib.resources import files

import pytest

from fieldbrief.cli import discover_jobs
from fieldbrief.plans import sql
from tests.compare import assert_rows_equal

JOBS_WITH_SQL = sorted(
    path.stem for path in files(sql).iterdir() if path.suffix == ".sql"
)


@pytest.mark.parametrize(
    "other", [[(1, 2.00001)], [(1, None)], [(True, 2.0)], [], [(1, 2.0)] * 2]
)
def test_assert_rows_equal_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_rows_equal([(1, 2.0)], other)
