"""Container for the star schema tables used by jobs and reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillhouse.schemas import WAREHOUSE_SCHEMAS


@dataclass(frozen=True)
class Warehouse:
    """Three dimension tables and the order line fact table, independent of their data source.

    `stored_totals` holds precomputed fact aggregates shared across reports, keyed by their grouping columns.
    """

    dim_date: DataFrame
    dim_customer: DataFrame
    dim_product_scd2: DataFrame
    fact_orders: DataFrame
    stored_totals: Mapping[tuple[str, ...], DataFrame] = field(default_factory=dict)

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables by name, dimensions first."""
        return {name: getattr(self, name) for name in WAREHOUSE_SCHEMAS}

    def dimensions(self) -> dict[str, DataFrame]:
        """Map each required foreign key of the fact table to its dimension table."""
        return {
            "date_key": self.dim_date,
            "customer_key": self.dim_customer,
            "product_key": self.dim_product_scd2,
        }
