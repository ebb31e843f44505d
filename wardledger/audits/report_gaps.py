"""Audits that explain the report's exclusions and internal inconsistencies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
)

from wardledger.functions.flags import (
    CATEGORY_NEITHER_SYSTEM,
    first_failure,
    first_match,
)
from wardledger.functions.measures import money_sum_or_zero
from wardledger.operators.aggregates import deduplicate
from wardledger.operators.joins import with_key_exists_flag, lookup
from wardledger.operators.sizing import broadcast_if_small
from wardledger.operators.skew import NO_SKEW, SkewProfile
from wardledger.operators.unions import union_by_name
from wardledger.plans.charges import GROUP_KEYS
from wardledger.plans.dimensions import (
    appointment_statuses,
    current_providers,
    get_labelled_departments,
)
from wardledger.plans.encounters import (
    get_non_visits_in_scope,
    get_visits_in_scope,
    with_status,
)
from wardledger.plans.layout import APPOINTMENTS, CHARGES
from wardledger.plans.report import Report
from wardledger.plans.scope import DEFAULT_SCOPE, Coverage, ReportScope, open_coverage
from wardledger.sources.warehouse import Source

REPORTED = "reported"


def report_ledger_reconciliation(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Aggregate ledger charges in the report window by department and first exclusion reason.

    The ``reported`` amounts sum to the report total unless a lookup join fans out.
    """
    coverage = open_coverage(spark, source, scope)
    warehouse = coverage.warehouse
    valid_keys = _lookup_keys(coverage)
    area_departments = coverage.within_area(warehouse["departments"]).select(
        "department_key"
    )
    lookups = {
        "patient_durable_key": valid_keys["patient"],
        "service_provider_durable_key": valid_keys["provider"],
        "billing_provider_durable_key": valid_keys["provider"],
        "service_department_key": valid_keys["department"],
        "department_key": broadcast_if_small(area_departments),
    }
    charges = coverage.within_window(warehouse.charges(), "service_date_key")
    skew = SkewProfile(charges, "encounter_key", *lookups)
    charge_totals = charges.groupBy(
        "encounter_key",
        *lookups,
        coverage.rules.is_reported_system().alias("in_system"),
    ).agg(count("*").alias("ledger_rows"), F.sum("amount").alias("amount"))
    charge_totals = lookup(
        charge_totals,
        _encounter_report_status(coverage, valid_keys),
        "encounter_key",
        "left",
        skew,
    )
    for key, lookup_df in lookups.items():
        charge_totals = with_key_exists_flag(
            charge_totals, key, lookup_df, f"has_{key}", skew
        )
    all_matched_sql = " AND ".join(f"has_{key}" for key in lookups)
    outcome = first_failure(
        [
            ("no_encounter", col("is_known")),
            ("other_area", col("has_department_key")),
            ("encounter_excluded", isnotnull("is_shown")),
            ("lookup_failed", col("is_shown") & expr(all_matched_sql)),
            ("other_system", col("in_system")),
        ],
        passed=REPORTED,
    )
    return charge_totals.groupBy(outcome.alias("outcome"), "department_key").agg(
        F.sum("ledger_rows").alias("ledger_rows"), money_sum_or_zero().alias("amount")
    )


def visit_exclusion_reasons(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Label each visit with the first report filter or lookup it fails, or ``reported``."""
    coverage = open_coverage(spark, source, scope)
    visits = coverage.warehouse["visits"]
    valid_keys = _lookup_keys(coverage)
    join_keys = {
        "encounter": "encounter_key",
        "provider": "provider_durable_key",
        "department": "department_key",
        "status": "profile_key",
        "patient": "patient_durable_key",
    }
    filters = [("outside_window", coverage.window.contains("date_key"))]
    filters += coverage.rules.contact_tests()
    flagged_visits = deduplicate(
        visits,
        "visit_key",
        *join_keys.values(),
        first_failure(filters, None).alias("filtered"),
    )
    skew = SkewProfile(visits, *join_keys.values())
    for name, key in join_keys.items():
        flagged_visits = with_key_exists_flag(
            flagged_visits, key, valid_keys[name], f"has_{name}", skew
        )
    lookup_outcome = first_failure(
        [(name, col(f"has_{name}")) for name in join_keys], passed=REPORTED
    )
    outcome = coalesce("filtered", lookup_outcome).alias("outcome")
    return flagged_visits.select("visit_key", "encounter_key", outcome)


def reported_charge_categories(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the category and count of appointment and charge rows per reported encounter.

    Appointment rows are categorized using all of the encounter's charges, while charge rows use
    only the charges included in the report.
    """
    is_appointment, is_charge = (
        col("record_type") == record_type for record_type in (APPOINTMENTS, CHARGES)
    )
    category = col("charge_category")
    return (
        Report.of(open_coverage(spark, source, scope), itemised=False)
        .rows()
        .groupBy("encounter_key")
        .agg(
            F.max(when(is_appointment, category)).alias("appointment_category"),
            F.max(when(is_charge, category)).alias("charge_row_category"),
            count_if(is_appointment).alias("appointment_rows"),
            count_if(is_charge).alias("charge_rows"),
        )
    )


def charge_category_conflicts(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Find encounters whose appointment and charge rows conflict because a lookup dropped rows."""
    encounter_categories = reported_charge_categories(spark, source, scope)
    expected_category = col("appointment_category")
    conflict = first_match(
        [
            (col("appointment_rows") == 0, "no_appointment_row"),
            (
                (col("charge_rows") == 0)
                & (expected_category != CATEGORY_NEITHER_SYSTEM),
                "no_charge_rows",
            ),
            (expected_category != col("charge_row_category"), "different_category"),
        ]
    )
    return encounter_categories.select(
        "encounter_key", conflict.alias("conflict"), *encounter_categories.columns[1:]
    ).filter(isnotnull("conflict"))


def multiplied_charge_groups(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Find charge groups that are duplicated in the report, with the overstated amount.

    Repeated visits, multiple current versions and duplicate departments all cause join fan-out.
    The overstated amounts plus the reconciliation's ``reported`` amounts equal the report total.
    """
    return (
        Report.of(open_coverage(spark, source, scope), itemised=False)
        .charge_rows()
        .groupBy(*GROUP_KEYS)
        .agg(
            count("*").alias("report_rows"),
            F.max("total_amount").alias("total_amount"),
            (F.sum("total_amount") - F.max("total_amount")).alias("overstated_amount"),
        )
        .filter("report_rows > 1")
    )


def _lookup_keys(coverage: Coverage) -> dict[str, DataFrame]:
    """Return the valid join keys for each of the report's lookups."""
    warehouse = coverage.warehouse
    spark = coverage.warehouse.spark
    return {
        "encounter": warehouse["encounters"].select("encounter_key"),
        "provider": current_providers(spark, warehouse).select("durable_key"),
        "department": broadcast_if_small(
            get_labelled_departments(coverage).select("department_key")
        ),
        "status": broadcast_if_small(
            appointment_statuses(spark, warehouse).select("profile_key")
        ),
        "patient": warehouse.current("patients").select("durable_key"),
    }


def _encounter_report_status(
    coverage: Coverage, valid_keys: dict[str, DataFrame]
) -> DataFrame:
    """Return each non-placeholder encounter with an ``is_shown`` flag.

    The flag is true if any of the encounter's in-scope contacts passes its lookups, and null if
    it has no contacts in scope.
    """
    warehouse = coverage.warehouse
    statuses = appointment_statuses(warehouse.spark, warehouse)
    visits = with_status(get_visits_in_scope(coverage), statuses, coverage.rules)
    join_keys = ["encounter_key", "provider_durable_key", "department_key"]
    contacts = union_by_name(
        df.select(join_keys) for df in (visits, get_non_visits_in_scope(coverage))
    )
    unfiltered_contacts = union_by_name(
        warehouse[name].select(join_keys) for name in ("visits", "encounters")
    )
    skew = SkewProfile(unfiltered_contacts, *join_keys[1:])
    contacts = with_key_exists_flag(
        contacts, "provider_durable_key", valid_keys["provider"], "has_provider", skew
    )
    contacts = with_key_exists_flag(
        contacts, "department_key", valid_keys["department"], "has_department", skew
    )
    in_scope_encounters = contacts.groupBy("encounter_key").agg(
        expr("bool_or(has_provider AND has_department) AS is_shown")
    )
    valid_encounters = (
        valid_keys["encounter"]
        .filter("encounter_key > 0")
        .withColumn("is_known", lit(True))
    )
    return lookup(
        valid_encounters, in_scope_encounters, "encounter_key", "left", NO_SKEW
    )
