"""A retail data warehouse on Spark that builds a validated star schema and reports from order lines."""

from tillhouse.warehouse import Warehouse

__all__ = ["Warehouse"]
