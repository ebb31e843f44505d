"""The encounter and charge report: patient encounters, their charges and open encounter counts.

Booked visits and unbooked encounters are first normalised to a common schema, the *contacts*. The
report is the union of two record types derived from them:

* an ``Appointments`` row per contact, with the count measures, and
* a ``Charges`` row per contact and charge group, with the charge amounts.

No row carries both, so any measure can be summed over the whole report without double counting.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from wardledger.functions.flags import (
    CATEGORY_NEITHER_SYSTEM,
    any_flag_yn,
    charge_category,
)
from wardledger.functions.measures import add_money
from wardledger.functions.text import concat_ws_strict, remove_token
from wardledger.operators.joins import lookup
from wardledger.operators.sizing import broadcast_if_small, fits_broadcast
from wardledger.operators.skew import (
    NO_SKEW,
    SALT_COLUMN,
    SkewHint,
    SkewProfile,
    resolve_hot_groups,
    is_large,
)
from wardledger.operators.unions import union_by_name
from wardledger.operators.windows import with_salted_group_totals
from wardledger.plans import layout
from wardledger.plans.charges import (
    GROUP_KEYS,
    categorise_encounters,
    select_charge_detail,
    net_charges,
    sum_by_system,
    sum_system_counts,
    summarise_charges,
    with_system_counts,
)
from wardledger.plans.dimensions import (
    appointment_statuses,
    current_providers,
    get_labelled_departments,
    alias_providers_for_role,
    get_non_placeholder_accounts,
)
from wardledger.plans.encounters import (
    get_non_visits_in_scope,
    get_visits_in_scope,
    with_status,
)
from wardledger.plans.scope import DEFAULT_SCOPE, Coverage, ReportScope, open_coverage
from wardledger.sources.folders import stage
from wardledger.sources.warehouse import Source, open_warehouse

VISITS, NON_VISITS = "visits", "non_visits"
PROVIDER_ROLES = ("appt", "service", "billing")
CONTACT_LOOKUP_KEYS = ("encounter_key", "patient_durable_key", "provider_durable_key")
PROVIDER_PAIR = ("service_provider_durable_key", "billing_provider_durable_key")
CHARGE_LOOKUP_KEYS = ("encounter_key", "patient_durable_key", *PROVIDER_PAIR)


@dataclass(frozen=True)
class Report:
    """The report's intermediate DataFrames, lazy or materialised, and the joins that combine them.

    Lookups are inner joins unless noted otherwise: unmatched rows are dropped and multiple matches
    fan out. In addition to the report's columns, the output includes ``encounter_key``,
    ``is_visit`` and the coverage's tag columns.

    ``counted`` holds the charges with ``pb_count`` and ``hb_count`` at the grain that is cheapest
    to rescan: ledger grain while the summary is lazy, and summary grain once it is materialised.
    """

    coverage: Coverage
    statuses: DataFrame
    departments: DataFrame
    providers: DataFrame
    counted: DataFrame
    summary: DataFrame
    visits: DataFrame | None
    non_visits: DataFrame | None
    stored_contacts: DataFrame | None = None

    @classmethod
    def of(
        cls, coverage: Coverage, itemised: bool = True, only: str | None = None
    ) -> Report:
        """Build the report, optionally restricted by ``only`` to ``VISITS`` or ``NON_VISITS``.

        If ``itemised`` is false, charge rows omit account ids and code lists. These are the most
        expensive columns to compute, and report totals do not need them.
        """
        warehouse = coverage.warehouse
        rules = coverage.rules
        tags = coverage.tags
        visits = None if only == NON_VISITS else get_visits_in_scope(coverage)
        non_visits = None if only == VISITS else get_non_visits_in_scope(coverage)
        selected_charges = charges = select_charge_detail(coverage)
        if only:
            encounter_keys = (visits if only == VISITS else non_visits).select(
                "encounter_key"
            )
            selected_charges = lookup(
                charges, encounter_keys, "encounter_key", "left_semi"
            )
        if itemised:
            detail = net_charges(
                selected_charges, tags, SkewProfile(charges, GROUP_KEYS)
            )
            summary = summarise_charges(detail, rules, tags)
        else:
            summary = sum_by_system(selected_charges, rules, [*tags, *GROUP_KEYS])
        return cls(
            coverage,
            statuses=appointment_statuses(warehouse.spark, warehouse),
            departments=get_labelled_departments(coverage),
            providers=current_providers(warehouse.spark, warehouse),
            counted=with_system_counts(charges, rules),
            summary=summary,
            visits=visits,
            non_visits=non_visits,
        )

    def rows(self) -> DataFrame:
        """Return all report rows, materialising large intermediates once for both record types."""
        report = self._with_stored_summary()
        if is_large(report.contacts):
            report = replace(
                report, stored_contacts=stage(report.contacts, "report-contacts")
            )
        return union_by_name([report.appointment_rows(), report.charge_rows()])

    def appointment_rows(self) -> DataFrame:
        """Return a row per contact with a current patient, categorised by all encounter charges."""
        rows = self._with_department(self.contacts.filter(isnotnull("patient_version")))
        category = try_element_at("charge_categories", self._scope_key)
        category = coalesce(category, lit(CATEGORY_NEITHER_SYSTEM))
        return rows.withColumns(
            {
                "record_type": lit(layout.APPOINTMENTS),
                "provider_search": col("appt_provider"),
                "app_service_yn": any_flag_yn("appt_app_flag"),
                "activity_date_key": col("date_key"),
                "appointment_count": lit(1),
                "charge_category": when(col("encounter_count") == 1, category),
            }
        ).drop("patient_version", "charge_categories")

    def charge_rows(self) -> DataFrame:
        """Return a row per contact and charge group, with patient and accounts from the charges."""
        zero_counters = {name: lit(0) for name in layout.COUNTER_COLUMNS}
        provider_columns = [f"{role}_provider" for role in PROVIDER_ROLES]
        joined = self._with_stored_summary()._charges_with_contacts()
        return joined.withColumns(
            {
                "record_type": lit(layout.CHARGES),
                "provider_search": concat_ws_strict("; ", *provider_columns),
                "app_service_yn": any_flag_yn(
                    *(f"{role}_app_flag" for role in PROVIDER_ROLES)
                ),
                "activity_date_key": col("service_date_key"),
                "appointment_time_key": expr("if(is_visit, appointment_time_key, 0)"),
                "total_amount": add_money("pb_amount", "hb_amount"),
                "charge_category": charge_category(col("shown_pb"), col("shown_hb")),
                **zero_counters,
            }
        )

    @cached_property
    def contacts(self) -> DataFrame:
        """The union of visits and unbooked encounters, with categories, patient and provider.

        Each contact has one row per current patient version, numbered by ``patient_version``, or a
        single row with a null ``patient_version`` if there is none. All lookups that may require a
        shuffle happen here, with the widest last.
        """
        if self.stored_contacts is not None:
            return self.stored_contacts
        skew = self._contact_skew
        key = "patient_durable_key"
        # Each contact type was just joined on encounter, so adding categories does not reshuffle it.
        rows = union_by_name(
            lookup(df, self._categories, "encounter_key", "left", skew)
            for df in self._contact_kinds
        )
        version = row_number().over(Window.partitionBy(key).orderBy("patient_mrn"))
        patients = self.patients.withColumn("patient_version", version)
        return self._with_appt_provider(lookup(rows, patients, key, "left", skew))

    @cached_property
    def patients(self) -> DataFrame:
        """The durable key and medical record number (MRN) of each current patient version."""
        current = self.coverage.warehouse.current("patients")
        return current.selectExpr(
            "durable_key AS patient_durable_key", "mrn AS patient_mrn"
        )

    def _with_stored_summary(self) -> Report:
        """Materialise the summary of a large ledger so that the ledger is scanned only once.

        Categories, hot keys and counts are then computed from the summary.
        """
        if self.counted is self.summary or not is_large(self.counted):
            return self
        summary = stage(self.summary, "report-summary")
        return replace(self, counted=summary, summary=summary)

    @cached_property
    def _scope_key(self) -> Column:
        """A single key expression that identifies a row's scope."""
        return struct(*self.coverage.tags) if self.coverage.tags else lit(0)

    @cached_property
    def _categories(self) -> DataFrame:
        """One row per charged encounter, with a map from ``_scope_key`` to charge category."""
        entries = collect_list(struct(self._scope_key, "charge_category"))
        return (
            categorise_encounters(self.counted, self.coverage.tags)
            .groupBy("encounter_key")
            .agg(map_from_entries(entries).alias("charge_categories"))
        )

    @cached_property
    def _contact_kinds(self) -> list[DataFrame]:
        contact_dfs = []
        if self.visits is not None:
            contact_dfs.append(self._booked_contacts())
        if self.non_visits is not None:
            contact_dfs.append(self._unbooked_contacts())
        return [
            df.drop("visit_key", "profile_key", "row_count", "attended")
            for df in contact_dfs
        ]

    def _with_appt_provider(self, contacts: DataFrame) -> DataFrame:
        appt_providers = alias_providers_for_role(
            self.providers, "appt", key="provider_durable_key"
        )
        joined = lookup(
            contacts, appt_providers, "provider_durable_key", skew=self._contact_skew
        )
        prefix = self.coverage.rules.encounter_id_prefix
        return joined.withColumn("appointment_type", remove_token("id_type", prefix))

    def _chargeable_contacts(self) -> DataFrame:
        """Return contacts, regardless of patient match, once per area that reports their department."""
        if self.stored_contacts is None:
            contacts = self._with_appt_provider(union_by_name(self._contact_kinds))
        else:
            contacts = self.stored_contacts.filter("coalesce(patient_version, 1) = 1")
            contacts = contacts.drop(
                "patient_version", "patient_mrn", "charge_categories"
            )
        if area_tags := self.coverage.area_tags:
            areas = self.departments.select("department_key", *area_tags).distinct()
            contacts = contacts.join(broadcast_if_small(areas), "department_key")
        return contacts.drop("patient_durable_key", "hb_account_id", "pb_account_id")

    def _in_shown_department(
        self, rows: DataFrame, key: str = "department_key"
    ) -> DataFrame:
        """Pre-filter to the rows that ``_with_department`` keeps, to avoid shuffling the rest."""
        tags = [tag for tag in self.coverage.area_tags if tag in rows.columns]
        department_keys = self.departments.selectExpr(f"department_key AS {key}", *tags)
        return rows.join(broadcast_if_small(department_keys), [key, *tags], "left_semi")

    def _with_department(
        self, rows: DataFrame, key: str = "department_key", prefix: str = ""
    ) -> DataFrame:
        """Join the department labels, plus any area tags that the rows do not already have."""
        area_tags = self.coverage.area_tags
        labels = [f"{name} AS {prefix}{name}" for name in layout.PLACE_LABEL_COLUMNS]
        departments = self.departments.selectExpr(
            f"department_key AS {key}", *area_tags, *labels
        )
        tags = [tag for tag in area_tags if tag in rows.columns]
        return rows.join(broadcast_if_small(departments), [key, *tags])

    def _booked_contacts(self) -> DataFrame:
        patient_classes = self.coverage.warehouse["encounters"].select(
            "encounter_key", "patient_class"
        )
        visits = self._in_shown_department(self.visits)
        visits = lookup(
            visits, patient_classes, "encounter_key", skew=self._contact_skew
        )
        column_renames = {
            "status": "appointment_status",
            "time_key": "appointment_time_key",
            "complete": "complete_flag",
        }
        return (
            with_status(visits, self.statuses, self.coverage.rules)
            .withColumnsRenamed(column_renames)
            .withColumn("is_visit", lit(True))
        )

    def _unbooked_contacts(self) -> DataFrame:
        """Return unbooked encounters. They have no status, so count as attended and never open."""
        return self._in_shown_department(self.non_visits).selectExpr(
            "*",
            "false AS is_visit",
            "CAST(NULL AS BIGINT) AS appointment_time_key",
            "1 AS encounter_count",
            "0 AS closeable_encounters",
            "0 AS open_encounters",
        )

    def _charges_with_contacts(self) -> DataFrame:
        """Join the charge groups to their contacts, and count each encounter's reported charges.

        Charge rows are categorised by the charges that remain after the charge-side lookups.
        Contact-side lookups affect all charges of an encounter equally, so the counts can be
        computed before the join, and both steps share one shuffle on encounter and salt. The
        category only depends on whether a count is positive, so the department joins, which may
        fan out, can be applied afterwards.
        """
        keys = [*self.coverage.tags, "encounter_key"]
        charge_hot_keys = resolve_hot_groups(self.summary, keys, self._charge_skew)
        contact_hot_keys = self._contact_skew.hot(keys)
        charge_groups = self._in_shown_department(
            self.summary, "service_department_key"
        )
        charge_groups = charge_hot_keys.scatter(
            self._with_parties(self._with_accounts(charge_groups))
        )
        groups_with_counts = with_salted_group_totals(
            charge_groups,
            keys,
            {"shown_pb": F.sum("pb_count"), "shown_hb": F.sum("hb_count")},
            charge_hot_keys,
            (
                self._shown_counts(charge_hot_keys.contains())
                if charge_hot_keys
                else charge_groups
            ),
        )
        contacts = charge_hot_keys.replicate(self._chargeable_contacts())
        joined = contact_hot_keys.replicate(groups_with_counts, "_visit_slice").join(
            contact_hot_keys.scatter(contacts, "_visit_slice"),
            [*keys, SALT_COLUMN, "_visit_slice"],
        )
        joined = self._with_department(joined, "service_department_key", "charge_")
        return self._with_department(joined)

    def _shown_counts(self, predicate: Column) -> DataFrame:
        """Count reported charges matching ``predicate``, skipping costly code lists and accounts."""
        keys = [*self.coverage.tags, *CHARGE_LOOKUP_KEYS, "service_department_key"]
        reported_charges = self._in_shown_department(
            self.counted.filter(predicate), "service_department_key"
        )
        return self._with_parties(sum_system_counts(reported_charges, keys))

    def _with_accounts(self, charge_groups: DataFrame) -> DataFrame:
        """Add the PB and HB primary account ids; null for a placeholder or unknown account."""
        if "pb_account_key" not in charge_groups.columns:
            return charge_groups
        accounts = get_non_placeholder_accounts(self.coverage.warehouse)

        def with_account_ids(rows: DataFrame, *prefixes: str) -> DataFrame:
            for prefix in prefixes:
                aliased_accounts = accounts.toDF(
                    f"{prefix}_account_key", f"{prefix}_account_id"
                )
                rows = lookup(
                    rows,
                    aliased_accounts,
                    f"{prefix}_account_key",
                    "left",
                    self._charge_skew,
                )
            return rows

        if self.counted is not self.summary or fits_broadcast(accounts):
            return with_account_ids(charge_groups, "pb", "hb")
        # Split the materialised groups so that each is shuffled only on its non-null account keys.
        has_pb = isnotnull("pb_account_key")
        has_hb = isnotnull("hb_account_key")
        return union_by_name(
            [
                with_account_ids(charge_groups.filter(has_pb & has_hb), "pb", "hb"),
                with_account_ids(charge_groups.filter(has_pb & ~has_hb), "pb"),
                with_account_ids(charge_groups.filter(~has_pb & has_hb), "hb"),
                charge_groups.filter(~has_pb & ~has_hb),
            ]
        )

    def _with_parties(self, charge_groups: DataFrame) -> DataFrame:
        """Join patient and providers to the charge groups, adding the widest columns last."""
        skew = self._charge_skew

        def with_providers(rows: DataFrame) -> DataFrame:
            for role in ("service", "billing"):
                role_providers = alias_providers_for_role(self.providers, role)
                rows = lookup(
                    rows, role_providers, f"{role}_provider_durable_key", skew=skew
                )
            return rows

        charge_groups = lookup(
            charge_groups, self.patients, "patient_durable_key", skew=skew
        )
        if self.counted is not self.summary or fits_broadcast(self.providers):
            return with_providers(charge_groups)
        # Enrich the distinct pairs first, so one shuffle of the materialised groups adds both providers.
        provider_pairs = with_providers(self.summary.select(*PROVIDER_PAIR).distinct())
        return lookup(charge_groups, provider_pairs, PROVIDER_PAIR, skew=skew)

    @cached_property
    def _charge_skew(self) -> SkewHint:
        """The hot keys of a materialised summary. A lazy summary implies a small ledger, so has none."""
        if self.counted is not self.summary:
            return NO_SKEW
        account_keys = [
            name for name in self.summary.columns if name.endswith("_account_key")
        ]
        return SkewProfile(
            self.summary, PROVIDER_PAIR, *CHARGE_LOOKUP_KEYS, *account_keys
        )

    @cached_property
    def _contact_skew(self) -> SkewProfile:
        contact_keys = union_by_name(
            self.coverage.warehouse[name].select("date_key", *CONTACT_LOOKUP_KEYS)
            for name in ("visits", "encounters")
        )
        return SkewProfile(
            self.coverage.within_window(contact_keys, "date_key"), *CONTACT_LOOKUP_KEYS
        )


def report_rows(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the full 51-column report without publishing it."""
    return (
        Report.of(open_coverage(spark, source, scope))
        .rows()
        .selectExpr(layout.REPORT_COLUMNS)
    )


def report_case_blind(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the report, ignoring ASCII case and trailing spaces when matching category values.

    Pass-through values keep their source spelling; procedure codes are listed in upper case.
    """
    return report_rows(
        spark, open_warehouse(spark, source).with_rules(case_blind=True), scope
    )


def visit_appointment_rows(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the report's ``Appointments`` rows for booked visits."""
    report = replace(
        Report.of(open_coverage(spark, source, scope), itemised=False), non_visits=None
    )
    return report.appointment_rows().selectExpr(layout.VISIT_APPOINTMENT_COLUMNS)


def visit_charge_rows(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the report's ``Charges`` rows for booked visits."""
    report = Report.of(open_coverage(spark, source, scope), only=VISITS)
    return report.charge_rows().selectExpr(layout.VISIT_CHARGE_COLUMNS)


def non_visit_appointment_rows(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the report's ``Appointments`` rows for encounters without a visit."""
    report = replace(
        Report.of(open_coverage(spark, source, scope), itemised=False), visits=None
    )
    return report.appointment_rows().selectExpr(layout.NON_VISIT_APPOINTMENT_COLUMNS)


def non_visit_charge_rows(
    spark: SparkSession, source: Source, scope: ReportScope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the report's ``Charges`` rows for encounters without a visit."""
    report = Report.of(open_coverage(spark, source, scope), only=NON_VISITS)
    return report.charge_rows().selectExpr(layout.NON_VISIT_CHARGE_COLUMNS)
