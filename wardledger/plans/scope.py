"""Date range and service area filters for reports."""

from copy import copy
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from wardledger.sources.calendar import DateKeyRange, get_date_key_range
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse


@dataclass(frozen=True)
class ReportScope:
    """An inclusive date range and a service area."""

    start: date = date(2019, 1, 1)
    end: date = date(2019, 2, 1)
    service_area: str = "10"

    def subfolder(self, folder: str) -> str:
        """Return a scope-specific subfolder, so a resumed job never reads another scope's tables."""
        return (
            f"{folder}/area-{quote(self.service_area, safe='')}_{self.start}_{self.end}"
        )


DEFAULT_SCOPE = ReportScope()

# Default date of the end-of-day snapshot of the visits table.
DEFAULT_AS_OF = date(2019, 3, 31)


class Coverage:
    """A scope applied to a warehouse. Centralises scope filtering for all report stages.

    A subclass can cover multiple scopes in one pass by tagging rows with their period and area and
    declaring those tag columns. Every stage includes them in its grouping and join keys.
    """

    area_tags: tuple[str, ...] = ()
    period_tags: tuple[str, ...] = ()

    def __init__(self, warehouse: Warehouse, scope: ReportScope = DEFAULT_SCOPE):
        self.warehouse = warehouse
        self.rules = warehouse.rules
        self.scope = scope

    @property
    def tags(self) -> tuple[str, ...]:
        """The names of all columns that identify a row's scope."""
        return self.area_tags + self.period_tags

    @cached_property
    def window(self) -> DateKeyRange:
        """The scope's date range as date keys."""
        return get_date_key_range(
            self.warehouse["dates"], self.scope.start, self.scope.end
        )

    def over(self, warehouse: Warehouse) -> "Coverage":
        """Return a copy bound to a warehouse with different facts but the same calendar and rules."""
        coverage = copy(self)
        coverage.warehouse = warehouse
        return coverage

    def within_window(self, rows: DataFrame, date_key: str) -> DataFrame:
        """Filter rows to the scope's date range."""
        return rows.filter(self.window.contains(date_key))

    def within_area(self, departments: DataFrame) -> DataFrame:
        """Filter departments to the scope's service area."""
        return departments.filter(
            self.rules.is_any("service_area_id", self.scope.service_area)
        )

    def for_every_area(self, departments: DataFrame) -> DataFrame:
        """Include the departments in every covered service area. A no-op for a single scope."""
        return departments


def open_coverage(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> Coverage:
    """Open a job's source and apply a scope to it."""
    return Coverage(open_warehouse(spark, source), scope)
