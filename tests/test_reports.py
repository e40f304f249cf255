"""Tests for report results on small hand-verified inputs, report parameters and exports."""

import pytest

from tests.support import rows
from tillhouse.reports import customers, exports, product_history, products
from tillhouse.sources.catalog import run_sql
from tillhouse.sources.datasets import read_stored_warehouse


@pytest.mark.parametrize(
    ("top", "fewest", "most"),
    [(products.top_n_products, 10, 30), (customers.top_n_customers, 10, 40)],
)
def test_top_n_returns_requested_row_count_and_validates_range(
    spark, sample_dir, top, fewest, most
):
    warehouse = read_stored_warehouse(spark, sample_dir)
    rows_at_min = rows(top(warehouse, fewest))
    rows_at_max = rows(top(warehouse, most))
    assert (len(rows_at_max), rows_at_max[:fewest]) == (most, rows_at_min)
    for invalid_limit in (fewest - 1, most + 1):
        with pytest.raises(ValueError, match=f"{fewest} to {most}"):
            top(warehouse, invalid_limit)
