"""Filter, decode and label dimension tables for reporting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardledger.functions.flags import first_match
from wardledger.functions.ordering import descending_nulls_last
from wardledger.functions.text import display_label, short_id
from wardledger.operators.aggregates import top_row_per_group
from wardledger.plans.scope import DEFAULT_SCOPE, Coverage, ReportScope, open_coverage
from wardledger.rules import Rules
from wardledger.sources.warehouse import Source, Warehouse, open_warehouse

# Values of the report's status_group column.
ATTENDED = 1
LEFT_UNSEEN = 2
NO_SHOW = 3
SCHEDULED = 4
OTHER_STATUS = 5


def status_group(rules: Rules) -> Column:
    """Map ``status`` to its status group."""
    statuses_by_group = {
        ATTENDED: rules.attended_statuses,
        LEFT_UNSEEN: rules.left_unseen_statuses,
        NO_SHOW: rules.no_show_statuses,
        SCHEDULED: rules.scheduled_statuses,
    }
    cases = [
        (rules.is_any("status", *statuses), group)
        for group, statuses in statuses_by_group.items()
    ]
    return first_match(cases, OTHER_STATUS)


def appointment_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Return reportable appointment profiles with an attended flag, status group and sort label.

    Excluded and null statuses are filtered out. ``attended`` is 1 or null, so it can be aggregated
    with either sum or count.
    """
    warehouse = open_warehouse(spark, source)
    rules = warehouse.rules
    label_cases = [
        (rules.is_any("status", status), label)
        for status, label in rules.status_sort_labels
    ]
    return (
        warehouse["appointment_profiles"]
        .filter(~rules.is_any("status", *rules.excluded_statuses))
        .withColumns(
            {
                "attended": when(rules.is_attended(), 1),
                "status_group": status_group(rules),
                "status_sort_label": first_match(label_cases, col("status")),
            }
        )
    )


def service_departments(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return service area departments labelled ``Name [id]``, plus placeholders labelled by name.

    A placeholder that is also a department in the service area appears once with each label, which
    duplicates the report rows that join to it.
    """
    return get_labelled_departments(open_coverage(spark, source, scope))


def get_labelled_departments(coverage: Coverage) -> DataFrame:
    """Build ``service_departments`` from an existing ``Coverage``."""
    departments = coverage.warehouse["departments"]
    rules = coverage.rules
    department_id = short_id(col("department_id"))
    area_departments = coverage.within_area(
        departments.filter(rules.is_any("id_type", rules.department_id_type))
    ).withColumns(
        {
            "department": display_label("name", department_id),
            "location": display_label("location_name", short_id(col("location_id"))),
        }
    )
    placeholders = coverage.for_every_area(
        departments.filter("department_key < 1")
    ).withColumns(
        {
            "department_id": department_id,
            "department": col("name"),
            "location": col("location_name"),
        }
    )
    return area_departments.unionByName(placeholders).select(
        "department_key",
        "department_id",
        "name",
        "department",
        "service_area_id",
        "location_id",
        "location_name",
        "location",
        *coverage.area_tags,
    )


def places_of_service(spark: SparkSession, source: Source) -> DataFrame:
    """Return internal places of service labelled ``Name [id]``, plus placeholders labelled by name."""
    warehouse = open_warehouse(spark, source)
    rules = warehouse.rules
    is_placeholder = col("place_key") < 1
    label = display_label("name", short_id(col("place_id")), bare_when=is_placeholder)
    return (
        warehouse["places"]
        .filter(is_placeholder | rules.is_any("id_type", rules.place_id_type))
        .select("place_key", "place_id", "name", label.alias("place"), "place_type")
    )


def provider_label(rules: Rules) -> Column:
    """Build a ``Name [id] - Type`` label, or just the name for placeholders and blank ids."""
    has_no_id = (col("provider_key") < 0) | rules.is_any(
        "provider_id", *rules.blank_provider_ids
    )
    return display_label("name", "provider_id", "provider_type", bare_when=has_no_id)


def current_providers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current versions of internal and placeholder providers.

    ``app_flag`` is 1 for advanced-practice providers. Providers with multiple current versions are
    not deduplicated.
    """
    warehouse = open_warehouse(spark, source)
    rules = warehouse.rules
    is_app = rules.is_any("provider_type", *rules.app_types)
    return (
        warehouse.current("providers")
        .filter(
            rules.is_any("id_type", rules.provider_id_type) | (col("provider_key") < 0)
        )
        .select(
            "provider_key",
            "durable_key",
            provider_label(rules).alias("provider"),
            "provider_type",
            "provider_id",
            "npi",
            "specialty",
            when(is_app, 1).otherwise(0).alias("app_flag"),
        )
    )


def get_latest_current_providers(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return the current row with the highest ``provider_key`` per durable key, for any id type."""
    versions = warehouse.current("providers").select(
        "durable_key", "provider_key", *columns
    )
    return top_row_per_group(
        versions, "durable_key", descending_nulls_last("provider_key")
    ).drop("provider_key")


def alias_providers_for_role(
    providers: DataFrame, role: str, key: str | None = None
) -> DataFrame:
    """Alias ``current_providers`` columns for a role, including that role's join key."""
    return providers.selectExpr(
        f"durable_key AS {key or role + '_provider_durable_key'}",
        f"provider AS {role}_provider",
        f"provider_type AS {role}_provider_type",
        f"specialty AS {role}_provider_specialty",
        f"app_flag AS {role}_app_flag",
    )


def get_non_placeholder_accounts(warehouse: Warehouse) -> DataFrame:
    """Return accounts excluding placeholders, so placeholder keys get a null id in a left join."""
    return warehouse["accounts"].filter("account_key > 0")
