"""Select eligible visits and non-visit encounters, and compute closure counters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardledger.functions.flags import tri_state_yn
from wardledger.operators.joins import lookup
from wardledger.operators.sizing import broadcast_if_small
from wardledger.operators.skew import NO_SKEW
from wardledger.plans.dimensions import appointment_statuses
from wardledger.plans.scope import DEFAULT_SCOPE, Coverage, ReportScope, open_coverage
from wardledger.rules import Rules
from wardledger.sources.warehouse import Source, Warehouse


def eligible_visits(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return visits in the reporting window that are patient contacts, regardless of status."""
    return get_visits_in_scope(open_coverage(spark, source, scope))


def non_visit_encounters(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return patient contacts in the reporting window that have no visit, such as calls and orders.

    Any matching visit excludes the encounter, even if it is canceled or outside the window.
    """
    return get_non_visits_in_scope(open_coverage(spark, source, scope))


def closure_counters(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return attended, closeable and open counters for each eligible visit with a valid status."""
    coverage = open_coverage(spark, source, scope)
    statuses = appointment_statuses(spark, coverage.warehouse)
    return with_status(get_visits_in_scope(coverage), statuses, coverage.rules).select(
        "visit_key",
        "encounter_key",
        "closed_yn",
        "encounter_count",
        "closeable_encounters",
        "open_encounters",
    )


def get_visits_in_scope(coverage: Coverage) -> DataFrame:
    """Build ``eligible_visits`` from an existing ``Coverage``."""
    contacts = coverage.warehouse["visits"].filter(coverage.rules.is_contact())
    return coverage.within_window(contacts, "date_key")


def get_non_visits_in_scope(coverage: Coverage) -> DataFrame:
    """Build ``non_visit_encounters`` from an existing ``Coverage``."""
    warehouse = coverage.warehouse
    rules = coverage.rules
    has_valid_key = col("encounter_key") > 0
    has_visit_type = ~rules.is_any("visit_type", *rules.unspecified_visit_types)
    contacts = warehouse["encounters"].filter(
        has_valid_key & rules.is_contact() & has_visit_type
    )
    visit_encounter_keys = (
        warehouse["visits"].select("encounter_key").filter(has_valid_key)
    )
    contacts_in_window = coverage.within_window(contacts, "date_key")
    return lookup(
        contacts_in_window, visit_encounter_keys, "encounter_key", "left_anti", NO_SKEW
    )


def with_status(visits: DataFrame, statuses: DataFrame, rules: Rules) -> DataFrame:
    """Join visits to ``appointment_statuses`` and add the closure counters.

    Each applicable counter takes the value of ``attended``, so it is null rather than 0 for an
    unattended visit.
    """
    attended = col("attended")
    needs_closing = rules.needs_closing()
    is_open = needs_closing & (col("closed") == 0)
    return visits.join(broadcast_if_small(statuses), "profile_key").withColumns(
        {
            "closed_yn": tri_state_yn(col("closed")),
            "encounter_count": attended,
            "closeable_encounters": when(needs_closing, attended).otherwise(0),
            "open_encounters": when(is_open, attended).otherwise(0),
        }
    )


def filter_by_status(
    visits: DataFrame, warehouse: Warehouse, condition: Column
) -> DataFrame:
    """Return visits whose appointment status meets ``condition``, with ``status`` added."""
    profiles = warehouse["appointment_profiles"].filter(condition)
    return visits.join(broadcast_if_small(profiles), "profile_key")


def filter_attended_visits(visits: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Filter visits to attended patient contacts, regardless of date or service area."""
    rules = warehouse.rules
    return filter_by_status(
        visits.filter(rules.is_contact()), warehouse, rules.is_attended()
    )


def closeable_visits(visits: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return attended visits whose documentation must be closed by a provider."""
    return filter_attended_visits(
        visits.filter(warehouse.rules.needs_closing()), warehouse
    )
