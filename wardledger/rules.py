"""Business rules: the warehouse's category values and the row predicates built on them."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, when

from wardledger.functions.text import fold_case, quoted


@dataclass(frozen=True)
class Rules:
    """The category values used by the jobs. Sites with different values can override them.

    Every predicate returns null for null input, so nulls match neither it nor its negation.
    """

    # Transaction types and billing systems of the ledger.
    charge: str = "Charge"
    payment: str = "Payment"
    adjustment: str = "Adjustment"
    refund: str = "Refund"
    professional: str = "Professional"
    hospital: str = "Hospital"

    # Appointment statuses grouped by outcome, and the labels that reports sort by.
    attended_statuses: tuple[str, ...] = ("Completed", "Arrived")
    left_unseen_statuses: tuple[str, ...] = ("Left without seen",)
    no_show_statuses: tuple[str, ...] = ("No Show",)
    scheduled_statuses: tuple[str, ...] = ("Scheduled", "Confirmed")
    excluded_statuses: tuple[str, ...] = ("Canceled", "HH Incomplete")
    status_sort_labels: tuple[tuple[str, str], ...] = (
        ("Completed", "1 - Completed"),
        ("Arrived", "2 - Arrived"),
        ("Scheduled", "3 - Scheduled"),
        ("No Show", "4 - No Show"),
        ("Left without seen", "5 - Left without Seen"),
    )

    # Visit and encounter types that do not count as patient contacts or do not require closing.
    excluded_visit_types: tuple[str, ...] = (
        "FINANCIAL NAVIGATOR",
        "FINANCIAL NAVIGATOR TRANSFER",
    )
    unspecified_visit_types: tuple[str, ...] = ("*Unspecified",)
    excluded_encounter_types: tuple[str, ...] = (
        "Erroneous Encounter",
        "Erroneous Telephone Encounter",
    )
    non_closeable_types: tuple[str, ...] = ("Hospital Encounter",)

    # Provider types that count as advanced-practice providers (APP).
    app_types: tuple[str, ...] = (
        "Nurse Practitioner",
        "Physician Assistant",
        "BHS Nurse Practitioner",
        "BHS Physician Assistant",
        "Nurse Anesthetist",
        "Certified Nurse Midwife",
    )

    # The id types of the health system's internal records, and blank or placeholder ids.
    department_id_type: str = "department"
    place_id_type: str = "place"
    provider_id_type: str = "provider"
    encounter_id_prefix: str = "encounter:"
    blank_provider_ids: tuple[str, ...] = ("", "*Deleted")
    placeholder_prefix: str = "*"

    # The operation value that marks a delete in the visit change feed.
    delete_operation: str = "delete"

    # Whether comparisons ignore ASCII case and trailing spaces, like a case-insensitive collation.
    case_blind: bool = False

    def comparable(self, column: str) -> Column:
        """Return a string column for comparison and grouping, case-folded if ``case_blind``."""
        return fold_case(column) if self.case_blind else col(column)

    def is_any(self, column: str, *values: str) -> Column:
        """Check whether a string column equals any of the values."""
        if not values:
            return when(isnotnull(column), False)
        if self.case_blind:
            return fold_case(column).isin([_fold_case_str(value) for value in values])
        return expr(f"{column} IN ({', '.join(map(quoted, values))})")

    def is_charge(self) -> Column:
        """Check whether a ledger row is a charge or a charge reversal."""
        return self.is_any("transaction_type", self.charge)

    def is_professional(self) -> Column:
        """Check whether a ledger row belongs to professional billing (PB)."""
        return self.is_any("billing_system", self.professional)

    def is_hospital(self) -> Column:
        """Check whether a ledger row belongs to hospital billing (HB)."""
        return self.is_any("billing_system", self.hospital)

    def is_reported_system(self) -> Column:
        """Check whether a ledger row belongs to professional or hospital billing."""
        return self.is_any("billing_system", self.professional, self.hospital)

    def systems(self) -> dict[str, Column]:
        """Return the predicate for each reported billing system, keyed by output column prefix."""
        return {"pb": self.is_professional(), "hb": self.is_hospital()}

    def is_attended(self) -> Column:
        """Check whether the appointment status indicates that the patient attended."""
        return self.is_any("status", *self.attended_statuses)

    def contact_tests(self) -> list[tuple[str, Column]]:
        """Return the checks a visit or encounter must pass, as (exclusion reason, predicate) pairs."""
        return [
            ("not_counted", expr("row_count = 1")),
            ("visit_type", ~self.is_any("visit_type", *self.excluded_visit_types)),
            (
                "encounter_type",
                ~self.is_any("encounter_type", *self.excluded_encounter_types),
            ),
        ]

    def is_contact(self) -> Column:
        """Check whether a visit or encounter counts as a patient contact."""
        (_, is_counted), (_, is_allowed_visit_type), (_, is_allowed_encounter_type) = (
            self.contact_tests()
        )
        return is_counted & is_allowed_visit_type & is_allowed_encounter_type

    def needs_closing(self) -> Column:
        """Check whether a visit's encounter type requires its provider to close it."""
        return ~self.is_any("encounter_type", *self.non_closeable_types)

    def is_deletion(self) -> Column:
        """Check whether a visit change record is a delete."""
        return self.is_any("operation", self.delete_operation)


def _fold_case_str(value: str) -> str:
    """Normalise a Python string like ``fold_case``; ``bytes.upper`` changes ASCII letters only."""
    return value.rstrip(" ").encode().upper().decode()
