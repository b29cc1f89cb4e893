"""Test exact jobs that can't be expressed in SQL against Python reference implementations."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_same_rows, query
from tillhouse.plans.inputs_sql import DISTINCT_LINES_CTE, MOVEMENTS_CTE


@pytest.mark.job("allocate_returns_fifo")
def test_returns_are_allocated_to_sales_in_fifo_order(outcome, data_dir):
    columns = "buyer, code, sold_at, is_return, src_order, units"
    movements = query(
        data_dir,
        f"WITH {DISTINCT_LINES_CTE}, {MOVEMENTS_CTE} SELECT {columns} FROM moves",
    )
    assert_same_rows(outcome.rows, brute_force.allocate_fifo(movements))


@pytest.mark.job("repeated_outlier_trimming")
def test_outlier_trimming_repeats_until_convergence(outcome, data_dir):
    lines = query(
        data_dir,
        f"WITH {DISTINCT_LINES_CTE} SELECT quantity, unit_price FROM lines WHERE is_sale",
    )
    expected = []
    while not expected or expected[-1][1] > len(lines):
        expected.append([len(expected) + 1, len(lines)])
        for column_index in (0, 1):
            fence = brute_force.upper_fence([line[column_index] for line in lines])
            inliers = [line for line in lines if line[column_index] - fence <= 0.000001]
            expected[-1] += [fence, len(lines) - len(inliers)]
            lines = inliers
    assert_same_rows(outcome.rows, expected)


@pytest.mark.job("near_duplicate_descriptions")
def test_finds_all_near_duplicate_description_pairs(outcome, data_dir):
    descriptions = query(
        data_dir, "SELECT description FROM invoice_lines WHERE description IS NOT NULL"
    )
    line_counts = Counter(
        text.strip().upper() for (text,) in descriptions if text.strip()
    )
    expected = [
        (a, b, distance, line_counts[a], line_counts[b])
        for a, b, distance in brute_force.near_pairs(line_counts)
    ]
    assert_same_rows(outcome.rows, expected)
