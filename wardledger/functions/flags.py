"""Column expressions that map conditions to report categories."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, when

# Encounter charge categories, based on hospital billing (HB) and professional billing (PB).
CATEGORY_BOTH_SYSTEMS = "2 - Both HB and PB"
CATEGORY_HOSPITAL_ONLY = "1 - HB Only"
CATEGORY_PROFESSIONAL_ONLY = "1 - PB Only"
CATEGORY_NEITHER_SYSTEM = "0 - Neither HB nor PB"


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN from (condition, value) pairs. Null conditions are treated as false."""
    first, *rest = list(cases) or [(lit(False), default)]
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first)).otherwise(
        default
    )


def first_failure(checks: Iterable[tuple[str, Column]], passed: str | None) -> Column:
    """Return the name of the first check that is false or null, or ``passed`` if all pass."""
    return first_match(
        [(~check.eqNullSafe(True), name) for name, check in checks], passed
    )


def all_present(*columns: str) -> Column:
    """Return whether all of the columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def any_flag_yn(*flags: str) -> Column:
    """Return ``Y`` if any of the 0/1 flag columns is set, otherwise ``N``."""
    return expr(f"if({' + '.join(flags)} > 0, 'Y', 'N')")


def tri_state_yn(flag: Column) -> Column:
    """Map 1 to ``Y``, null to ``N/A`` and any other value to ``N``."""
    return when(flag == 1, "Y").when(flag.isNull(), "N/A").otherwise("N")


def charge_category(pb_count: Column, hb_count: Column) -> Column:
    """Categorise by which billing systems have charges. Null counts are treated as zero."""
    has_professional = pb_count > 0
    has_hospital = hb_count > 0
    return first_match(
        [
            (has_professional & has_hospital, CATEGORY_BOTH_SYSTEMS),
            (has_hospital, CATEGORY_HOSPITAL_ONLY),
            (has_professional, CATEGORY_PROFESSIONAL_ONLY),
        ],
        CATEGORY_NEITHER_SYSTEM,
    )
