"""Generate a small random warehouse with frequent data quality issues and edge cases.

Keys are sampled from small ranges to produce group collisions, tied amounts and skew (a third of
the rows share one key). All names, ids and malformed strings are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import Tables

FIRST_DAY = date(2018, 11, 20)
LAST_DAY = date(2019, 4, 20)
MISSING_DAY = date(2019, 1, 20)
BUSY_DAYS = [
    date(2018, 11, 25),
    date(2018, 12, 31),
    date(2019, 1, 1),
    date(2019, 1, 2),
    MISSING_DAY,
    date(2019, 1, 31),
    date(2019, 2, 1),
    date(2019, 2, 2),
    date(2019, 3, 4),
    date(2019, 3, 31),
    date(2019, 4, 4),
]
EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "R&D <5µg>",
    "\\N",
    "null",
    "straße é é 𝒳 ～",
    "long " * 20,
]
STATUSES = [
    "Completed",
    "Arrived",
    "No Show",
    "Left without seen",
    "Scheduled",
    "Confirmed",
    "Canceled",
    "HH Incomplete",
    "Rescheduled",
    "completed",
    "confirmed ",
    "CANCELED",
    " Arrived",
    None,
]
VISIT_TYPES = [
    "FINANCIAL NAVIGATOR",
    "Financial Navigator ",
    "*Unspecified",
    *EDGE_CASE_TEXTS,
]
ENCOUNTER_TYPES = ["Hospital Encounter"] * 3 + [
    "hospital encounter",
    "Erroneous Encounter",
]
CODES = ["A", "B", "C", "D", "a", "B ", "", "é", "É", "𝒳", "～", "E&M", "KIT, LARGE"]
AMOUNTS = [
    "10.00",
    "10.00",
    "10.00",
    "20.00",
    "-10.00",
    "-20.00",
    "0.00",
    "0.05",
    "999.99",
]


def to_date_key(day: date) -> int:
    """Return a surrogate key that increases with the date but cannot be parsed as one."""
    return 5_000 + 3 * (day - FIRST_DAY).days


def make_date_rows() -> list[dict]:
    """Build the date dimension rows, omitting one day in the middle of the report window."""
    days = (FIRST_DAY + timedelta(n) for n in range((LAST_DAY - FIRST_DAY).days + 1))
    return [
        {"date_key": to_date_key(day), "date_value": day}
        for day in days
        if day != MISSING_DAY
    ]


class MessyDataGenerator(random.Random):
    """Random row generator for the messy warehouse."""

    def mostly(self, default, *edge_cases):
        roll = self.random()
        return (
            None
            if roll < 0.03
            else self.choice(edge_cases) if roll < 0.15 and edge_cases else default
        )

    def key(self, max_key: int):
        valid_key = 1 if self.random() < 0.4 else self.randint(1, max_key)
        return self.mostly(valid_key, valid_key, 0, -1, max_key + 1)

    def day_key(self):
        day = date(2019, 1, 15) if self.random() < 0.4 else self.choice(BUSY_DAYS)
        return self.mostly(
            to_date_key(day), to_date_key(day + timedelta(self.randint(1, 9))), -1
        )

    def moment(self):
        day = self.choice([*BUSY_DAYS[-6:], date(2019, 4, 1), date(2019, 4, 1)])
        hour = self.choice([0, 0, 12, 23])
        return self.mostly(datetime(day.year, day.month, day.day, hour))

    def text(self, default: str):
        return self.mostly(default, *EDGE_CASE_TEXTS)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10) + [self.choice(rows)] * 5
        self.shuffle(rows)
        return rows

    def department(self, key: int) -> dict:
        service_areas = {
            4: "20",
            5: "010",
            6: "10 ",
            7: None,
            8: "",
            -1: "*Unspecified",
        }
        return {
            "department_key": key,
            "department_id": f"D{key}" * (15 if key in (0, 2) else 1),
            "name": self.text(f"Department {key % 5}"),
            "id_type": {3: "Department", -1: None}.get(key, "department"),
            "service_area_id": service_areas.get(key, "10"),
            "location_id": self.text(f"L{key % 3}"),
            "location_name": None if key == 2 else f"Location {key % 3}",
        }

    def place(self, key: int) -> dict:
        return {
            "place_key": key,
            "place_id": self.text(f"S{key}"),
            "name": self.text(f"Place {key}"),
            "place_type": self.text("Office"),
            "id_type": self.choice(["place", "place", "external", None]),
        }

    def provider(self, key: int, durable_key: int, is_current) -> dict:
        provider_type = self.choice(["Physician", "Physician", "Nurse Practitioner"])
        return {
            "provider_key": key,
            "durable_key": durable_key,
            "provider_id": self.mostly(
                f"P{durable_key}", "", "*Deleted", "*deleted", " "
            ),
            "name": self.text(f"Provider {key}"),
            "provider_type": self.mostly(
                provider_type, "nurse anesthetist", "Certified Nurse Midwife"
            ),
            "npi": self.text(f"N{durable_key}"),
            "specialty": self.text(f"Specialty {key % 4}"),
            "id_type": (
                "provider"
                if key == 1
                else self.mostly("provider", "external", "PROVIDER")
            ),
            "is_current": is_current,
            "valid_from": self.mostly(self.choice(BUSY_DAYS[:7]), None),
        }

    def patient(self, key: int, is_current) -> dict:
        mrn = self.mostly(f"M{key}", f"M{key + 1}", f"M{key + 1}", "", "*Unspecified")
        return {"durable_key": key, "mrn": mrn, "is_current": is_current}

    def contact(self, encounter_key) -> dict:
        return {
            "encounter_key": encounter_key,
            "encounter_id": self.text(f"E{encounter_key}"),
            "id_type": self.mostly(
                "encounter:Contact", "encounter:encounter:X", "Encounter:Y"
            ),
            "date_key": self.day_key(),
            "patient_durable_key": self.key(25),
            "provider_durable_key": self.key(12),
            "department_key": self.key(9),
            "encounter_type": self.mostly("Office Visit", *ENCOUNTER_TYPES),
            "visit_type": self.mostly("FOLLOW UP", *VISIT_TYPES),
            "row_count": self.mostly(1, 1, 0),
        }

    def encounter(self, key: int) -> dict:
        row = {**self.contact(key), "patient_class": self.text("Outpatient")}
        if key == 1:
            row.update(
                date_key=to_date_key(date(2019, 1, 1)),
                provider_durable_key=1,
                department_key=1,
            )
            row.update(encounter_type="Lab", visit_type="LAB DRAW", row_count=1)
        return row

    def visit(self, key: int) -> dict:
        return {
            **self.contact(self.mostly(self.randint(2, 80), 2, 2, -1, 0, 999)),
            "visit_key": key,
            "time_key": self.mostly(self.choice([800, 900]), None),
            "profile_key": self.mostly(
                self.choice([1, 1, 1, 2, 3, self.randint(1, 15)])
            ),
            "financial_class": self.text(self.choice(["Commercial", "Self-Pay"])),
            "hb_account_id": self.mostly(f"A{self.randint(1, 3)}", None),
            "pb_account_id": self.mostly(f"A{self.randint(1, 3)}", None),
            "complete": self.mostly(1, 0),
            "closed": self.mostly(self.choice([0, 1]), 2, None),
            "closed_date_key": self.day_key(),
        }

    def update(self, key: int) -> dict:
        changed_at = self.moment()
        change_metadata = {
            "update_key": key,
            "changed_at": changed_at,
            "visit_key": self.key(320) or 1,
        }
        if self.random() < 0.15:
            return {**change_metadata, "operation": "delete"}
        row = {
            **self.visit(0),
            **change_metadata,
            "operation": self.choice(["upsert"] * 5 + ["Delete"]),
        }
        if changed_at and self.random() < 0.7:
            row["closed_date_key"] = to_date_key(changed_at.date())
        return row

    def transaction(self, key: int) -> dict:
        billing_system = self.choice(["Professional", "Hospital"])
        return {
            "transaction_key": key,
            "encounter_key": self.key(120),
            "service_date_key": self.day_key(),
            "patient_durable_key": self.key(4),
            "service_provider_durable_key": self.key(4),
            "billing_provider_durable_key": self.key(2),
            "department_key": self.key(9),
            "service_department_key": self.key(5),
            "billing_system": self.mostly(
                billing_system, "Dental", "professional", "Hospital "
            ),
            "account_key": self.key(self.choice([4, 3_000])),
            "procedure_code": self.mostly(self.choice(CODES[:4]), *CODES),
            "transaction_type": self.mostly(
                "Charge", "Payment", "Adjustment", "Refund", "charge "
            ),
            "amount": self.mostly(Decimal(self.choice(AMOUNTS))),
            "quantity": self.mostly(1, 0, -1, -1, 2, 3),
            "posted_at": self.moment(),
            "corrects_key": self.mostly(
                None, key - 1, key - 1, key - 2, key, key + 1, 1
            ),
        }

    def ledger(self) -> list[dict]:
        rows = []
        for key in range(1, 2_501):
            row = self.transaction(key)
            if rows and self.random() < 0.5:
                copied_columns = self.sample(list(row)[1:-2], self.choice([10, 12, 13]))
                row.update({column: rows[-1][column] for column in copied_columns})
            rows.append(row)
        return self.with_copies(rows)


def generate_messy_tables(seed: int = 1) -> Tables:
    """Generate all tables of the messy warehouse."""
    generator = MessyDataGenerator(seed)
    is_current_flags = [0, 0, 0, 1, None]
    return {
        "dates": make_date_rows(),
        "appointment_profiles": [
            {"profile_key": key, "status": status}
            for key, status in enumerate(STATUSES, 1)
        ],
        "departments": [generator.department(key) for key in range(-1, 10)],
        "places": [generator.place(key) for key in range(-2, 30)],
        "providers": [
            generator.provider(key, key, int(key != 7)) for key in range(-1, 13)
        ]
        + [
            generator.provider(
                key, generator.randint(1, 12), generator.choice(is_current_flags)
            )
            for key in range(20, 45)
        ],
        "patients": [generator.patient(key, int(key != 3)) for key in range(-1, 26)]
        + [
            generator.patient(
                generator.randint(4, 25), generator.choice(is_current_flags)
            )
            for _ in range(50)
        ],
        "encounters": [generator.encounter(key) for key in range(-1, 121)]
        + [generator.encounter(key) for key in range(200, 330)],
        "visits": generator.with_copies(
            [generator.visit(key) for key in range(1, 200)]
        ),
        "visit_updates": generator.with_copies(
            [generator.update(key) for key in range(1, 250)]
        ),
        "billing_transactions": generator.ledger(),
        "accounts": [
            {"account_key": key, "account_id": generator.mostly(f"A{key}")}
            for key in range(-1, 2_000)
        ],
    }
