"""Encounter and charge analytics for a health system's warehouse, on Apache Spark."""

from wardledger.jobs.publish import encounter_charge_report
from wardledger.plans.report import report_rows
from wardledger.plans.scope import ReportScope
from wardledger.rules import Rules
from wardledger.site import SiteSettings
from wardledger.sources.warehouse import Warehouse

__all__ = [
    "ReportScope",
    "Rules",
    "SiteSettings",
    "Warehouse",
    "encounter_charge_report",
    "report_rows",
]
