"""The report schema and the columns populated by each of its four row types."""

from wardledger.sources.schemas import INT, LONG, TEXT, TOTAL, schema_of

# Values of the record_type column.
APPOINTMENTS = "Appointments"
CHARGES = "Charges"

REPORT_SCHEMA = schema_of(
    record_type=TEXT,
    appointment_type=TEXT,
    encounter_id=TEXT,
    patient_class=TEXT,
    appt_provider=TEXT,
    appt_provider_type=TEXT,
    appt_provider_specialty=TEXT,
    service_provider=TEXT,
    service_provider_type=TEXT,
    service_provider_specialty=TEXT,
    billing_provider=TEXT,
    billing_provider_type=TEXT,
    billing_provider_specialty=TEXT,
    provider_search=TEXT,
    app_service_yn=TEXT,
    department=TEXT,
    department_id=TEXT,
    location=TEXT,
    location_id=TEXT,
    charge_department=TEXT,
    charge_department_id=TEXT,
    charge_location=TEXT,
    charge_location_id=TEXT,
    appointment_status=TEXT,
    encounter_type=TEXT,
    visit_type=TEXT,
    financial_class=TEXT,
    activity_date_key=LONG,
    appointment_time_key=LONG,
    patient_mrn=TEXT,
    hb_account_id=TEXT,
    pb_account_id=TEXT,
    complete_flag=INT,
    closed_yn=TEXT,
    closed_date_key=LONG,
    appointment_count=INT,
    pb_amount=TOTAL,
    pb_count=LONG,
    pb_quantity=LONG,
    pb_codes=TEXT,
    hb_amount=TOTAL,
    hb_count=LONG,
    hb_quantity=LONG,
    hb_codes=TEXT,
    total_amount=TOTAL,
    charge_category=TEXT,
    status_sort_label=TEXT,
    status_group=INT,
    encounter_count=INT,
    closeable_encounters=INT,
    open_encounters=INT,
)
REPORT_COLUMNS = REPORT_SCHEMA.names

COUNTER_COLUMNS = (
    "appointment_count",
    "encounter_count",
    "closeable_encounters",
    "open_encounters",
)
PLACE_LABEL_COLUMNS = ("department", "department_id", "location", "location_id")

_CHARGE_ONLY_COLUMNS = {
    *(
        name
        for name in REPORT_COLUMNS
        if name.startswith(("service_provider", "billing_provider"))
    ),
    *(f"charge_{name}" for name in PLACE_LABEL_COLUMNS),
    *(f"pb_{measure}" for measure in ("amount", "count", "quantity", "codes")),
    *(f"hb_{measure}" for measure in ("amount", "count", "quantity", "codes")),
    "total_amount",
}
_VISIT_ONLY_COLUMNS = {
    "appointment_status",
    "financial_class",
    "complete_flag",
    "closed_yn",
    "closed_date_key",
    "status_sort_label",
    "status_group",
}
_VISIT_OR_CHARGE_COLUMNS = {"appointment_time_key", "hb_account_id", "pb_account_id"}


def _report_columns_except(excluded_columns: set[str]) -> list[str]:
    return [name for name in REPORT_COLUMNS if name not in excluded_columns]


VISIT_APPOINTMENT_COLUMNS = _report_columns_except(_CHARGE_ONLY_COLUMNS)
VISIT_CHARGE_COLUMNS = REPORT_COLUMNS
NON_VISIT_APPOINTMENT_COLUMNS = _report_columns_except(
    _CHARGE_ONLY_COLUMNS | _VISIT_ONLY_COLUMNS | _VISIT_OR_CHARGE_COLUMNS
)
NON_VISIT_CHARGE_COLUMNS = _report_columns_except(_VISIT_ONLY_COLUMNS)
