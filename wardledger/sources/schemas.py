"""Declared schemas of the warehouse tables. All columns are nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DATES = schema_of(date_key=LONG, date_value=DATE)

APPOINTMENT_PROFILES = schema_of(profile_key=LONG, status=TEXT)

DEPARTMENTS = schema_of(
    department_key=LONG,
    department_id=TEXT,
    name=TEXT,
    id_type=TEXT,
    service_area_id=TEXT,
    location_id=TEXT,
    location_name=TEXT,
)

PLACES = schema_of(
    place_key=LONG, place_id=TEXT, name=TEXT, place_type=TEXT, id_type=TEXT
)

PROVIDERS = schema_of(
    provider_key=LONG,
    durable_key=LONG,
    provider_id=TEXT,
    name=TEXT,
    provider_type=TEXT,
    npi=TEXT,
    specialty=TEXT,
    id_type=TEXT,
    is_current=INT,
    valid_from=DATE,
)

PATIENTS = schema_of(durable_key=LONG, mrn=TEXT, is_current=INT)

ENCOUNTERS = schema_of(
    encounter_key=LONG,
    encounter_id=TEXT,
    id_type=TEXT,
    date_key=LONG,
    patient_durable_key=LONG,
    provider_durable_key=LONG,
    department_key=LONG,
    patient_class=TEXT,
    encounter_type=TEXT,
    visit_type=TEXT,
    row_count=INT,
)

VISITS = schema_of(
    visit_key=LONG,
    encounter_key=LONG,
    encounter_id=TEXT,
    id_type=TEXT,
    date_key=LONG,
    time_key=LONG,
    patient_durable_key=LONG,
    provider_durable_key=LONG,
    department_key=LONG,
    profile_key=LONG,
    encounter_type=TEXT,
    visit_type=TEXT,
    financial_class=TEXT,
    hb_account_id=TEXT,
    pb_account_id=TEXT,
    complete=INT,
    closed=INT,
    closed_date_key=LONG,
    row_count=INT,
)

VISIT_UPDATES = StructType(
    [*schema_of(update_key=LONG, changed_at=TIMESTAMP, operation=TEXT), *VISITS]
)

BILLING_TRANSACTIONS = schema_of(
    transaction_key=LONG,
    encounter_key=LONG,
    service_date_key=LONG,
    patient_durable_key=LONG,
    service_provider_durable_key=LONG,
    billing_provider_durable_key=LONG,
    department_key=LONG,
    service_department_key=LONG,
    billing_system=TEXT,
    account_key=LONG,
    procedure_code=TEXT,
    transaction_type=TEXT,
    amount=AMOUNT,
    quantity=LONG,
    posted_at=TIMESTAMP,
    corrects_key=LONG,
)

ACCOUNTS = schema_of(account_key=LONG, account_id=TEXT)

TABLES = {
    "dates": DATES,
    "appointment_profiles": APPOINTMENT_PROFILES,
    "departments": DEPARTMENTS,
    "places": PLACES,
    "providers": PROVIDERS,
    "patients": PATIENTS,
    "encounters": ENCOUNTERS,
    "visits": VISITS,
    "visit_updates": VISIT_UPDATES,
    "billing_transactions": BILLING_TRANSACTIONS,
    "accounts": ACCOUNTS,
}
