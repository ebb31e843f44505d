"""Site configuration: report scope, rule overrides, and table and column name mappings.

Settings are read from a single TOML file. Omitted settings keep their defaults:

    [scope]
    start = 2019-01-01
    end = 2019-01-31
    service_area = "20"

    [rules]
    provider_id_type = "staff-number"
    excluded_statuses = ["Cancelled"]

    [tables]
    visits = "booking_fact"

    [columns.visits]
    encounter_key = "contact_no"
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from wardledger.plans.scope import DEFAULT_SCOPE, ReportScope
from wardledger.rules import Rules
from wardledger.sources.folders import read_text
from wardledger.sources.schemas import TABLES
from wardledger.sources.warehouse import NameMapping, Warehouse


class SettingsError(ValueError):
    """Raised when a settings file contains an unknown key or a value of the wrong type."""


@dataclass(frozen=True)
class SiteSettings:
    """The parsed contents of a settings file."""

    scope: ReportScope = DEFAULT_SCOPE
    rules: Rules = Rules()
    naming: NameMapping = field(default_factory=NameMapping)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "SiteSettings":
        """Load a settings file from any file system that Spark can access."""
        return cls.parse(read_text(spark, path))

    @classmethod
    def parse(cls, text: str) -> "SiteSettings":
        """Parse TOML text. Unknown keys are rejected so typos cannot silently fall back to defaults."""
        empty_sections = {"scope": {}, "rules": {}, "tables": {}, "columns": {}}
        config = empty_sections | _validate_section(
            "the file", tomllib.loads(text), empty_sections
        )
        column_mappings = _validate_section(
            "columns", config["columns"], dict.fromkeys(TABLES, {})
        )
        return cls(
            ReportScope(
                **_validate_section("scope", config["scope"], vars(DEFAULT_SCOPE))
            ),
            Rules(**_validate_section("rules", config["rules"], vars(Rules()))),
            NameMapping(
                _validate_section(
                    "tables", config["tables"], dict.fromkeys(TABLES, "")
                ),
                {
                    table: _validate_section(
                        f"columns.{table}",
                        mapping,
                        dict.fromkeys(TABLES[table].names, ""),
                    )
                    for table, mapping in column_mappings.items()
                },
            ),
        )

    def open(
        self, spark: SparkSession, source: str, in_catalog: bool = False
    ) -> Warehouse:
        """Open the site's warehouse, failing fast if a mapped table or column does not exist."""
        factory = Warehouse.from_catalog if in_catalog else Warehouse.from_folder
        warehouse = factory(spark, source, self.rules, self.naming)
        warehouse.require(*self.naming.tables, *self.naming.columns)
        return warehouse


def _validate_section(section: str, settings: Mapping, defaults: Mapping) -> dict:
    unknown_keys = sorted(set(settings) - set(defaults))
    if unknown_keys:
        raise SettingsError(
            f"{section} has no setting {unknown_keys[0]}; it has {', '.join(defaults)}"
        )
    return {
        name: _coerce_to_default_type(defaults[name], value, name)
        for name, value in settings.items()
    }


def _coerce_to_default_type(default: object, value: object, name: str) -> object:
    """Validate a value against the type of its default, converting lists to tuples."""
    if isinstance(default, tuple) and isinstance(value, list):
        return tuple(_coerce_to_default_type(default[0], item, name) for item in value)
    if type(value) is not type(default):
        expected_type = "list" if isinstance(default, tuple) else type(default).__name__
        raise SettingsError(f"{name} takes a {expected_type}, not {value!r}")
    return value
