"""Verify that ``assert_same_rows``, which the other tests rely on, detects mismatches."""

import pytest

from tests.support import assert_same_rows

ROWS = [("a", 1.0), ("a", 1.0), ("b", None)]


def test_assert_same_rows_ignores_order_and_rounding_error():
    assert_same_rows([("b", None), ("a", 1 + 1e-12), ("a", 1.0)], ROWS)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        ROWS[1:],
        [*ROWS, ("c", 1.0)],
        [("a", 1.0), ("a", 1.00001), ("b", None)],
        [("a", 1.0), ("a", float("nan")), ("b", None)],
        [("a", 1.0), ("a", 1.0), ("b", 0.0)],
    ],
)
def test_assert_same_rows_raises_on_mismatch(rows):
    with pytest.raises(AssertionError):
        assert_same_rows(rows, ROWS)
