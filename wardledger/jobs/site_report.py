"""Run the report on a site's warehouse, configured entirely through a settings file."""

import warnings

from pyspark.sql import DataFrame, SparkSession

from wardledger.jobs.publish import encounter_charge_report
from wardledger.site import SiteSettings
from wardledger.sources.warehouse import Warehouse


class NoNativeRecordsWarning(UserWarning):
    """Issued when the departments or providers table has no rows with the site's native ID type."""


def site_report(
    spark: SparkSession,
    location: str,
    settings: SiteSettings,
    output: str | None = None,
    in_catalog: bool = False,
) -> DataFrame:
    """Write the report for the warehouse in a folder or catalog database, and return it."""
    warehouse = settings.open(spark, location, in_catalog)
    _check_id_types(warehouse)
    return encounter_charge_report(spark, warehouse, output, **vars(settings.scope))


def _check_id_types(warehouse: Warehouse) -> None:
    """Warn if an ID type matches no rows, as the report would silently contain only placeholders."""
    rules = warehouse.rules
    native_id_types = {
        "departments": rules.department_id_type,
        "providers": rules.provider_id_type,
    }
    for table, id_type in native_id_types.items():
        if warehouse[table].filter(rules.is_any("id_type", id_type)).isEmpty():
            message = f"none of the {table} has the id type {id_type!r}"
            warnings.warn(message, NoNativeRecordsWarning, stacklevel=3)
