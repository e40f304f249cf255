"""Publish a candidate warehouse only if it passes validation."""

from dataclasses import dataclass

from pyspark.sql.functions import col

from tillhouse.quality.checks import quality_report
from tillhouse.quality.constraints import constraint_report
from tillhouse.sources.datasets import export_tables
from tillhouse.sources.store import Release, open_store
from tillhouse.warehouse import Warehouse


@dataclass(frozen=True)
class PublishResult:
    """The validation failure counts of a publish attempt, and the live release immediately after it."""

    failed_checks: int
    failed_rules: int
    live: Release

    @property
    def published(self) -> bool:
        """Whether the candidate was published."""
        return self.failed_checks == 0 and self.failed_rules == 0


def publish_if_valid(
    candidate: Warehouse, location: str, attempt_name: str
) -> PublishResult:
    """Replace the live store with the candidate only if all quality checks and constraints pass.

    The results are always saved under `attempts/<attempt_name>` in the store's folder. All four tables are
    published atomically, so a rejected or interrupted attempt leaves the previous warehouse intact.
    """
    spark = candidate.fact_orders.sparkSession
    reports = {
        "checks": quality_report(candidate),
        "rules": constraint_report(candidate),
    }
    saved_reports = export_tables(spark, reports, f"{location}/attempts/{attempt_name}")
    failed_checks, failed_rules = (
        saved_reports[name].filter(col("violations") > 0).count() for name in reports
    )
    live_release = open_store(spark, location)
    if failed_checks == 0 and failed_rules == 0:
        live_release = live_release.publish(
            replace=candidate.tables(), keep_others=False
        )
    return PublishResult(failed_checks, failed_rules, live_release)
