"""Test that approximate jobs stay within their documented error bounds."""

import math
import random

import numpy as np
import pytest

from tests import brute_force
from tests.support import query, rows
from tillhouse.plans.inputs_sql import DISTINCT_LINES_CTE


def _is_close_count(estimate, true_count, scale=None):
    return abs(estimate - true_count) <= max(2, 0.05 * (scale or true_count))


@pytest.mark.job("approx_outlier_fences")
def test_approximate_fences_have_bounded_rank_error_and_exact_counts(outcome, data_dir):
    lines = query(
        data_dir,
        f"WITH {DISTINCT_LINES_CTE} SELECT quantity, unit_price FROM lines WHERE is_sale",
    )
    result = sorted(outcome.rows)
    assert [row[0] for row in result] == ["quantity", "unit_price"]
    for column_index, (_, line_count, q1, q3, fence, outlier_count) in enumerate(
        result
    ):
        values = [line[column_index] for line in lines]
        lines = [line for line in lines if line[column_index] <= fence]
        assert (line_count, outlier_count) == (len(values), len(values) - len(lines))
        assert fence == (q3 + 3 * (q3 - q1) if values else None)
        assert brute_force.is_within_rank_error(q1, values, 0.25, 0.001)
        assert brute_force.is_within_rank_error(q3, values, 0.75, 0.001)
