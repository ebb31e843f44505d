"""Tests for adapting the report to a fictional site's warehouse using only a settings file."""

import pyarrow.parquet as pq
import pytest

from tests.support import read_table, tuples
from wardledger.jobs.site_report import NoNativeRecordsWarning, site_report
from wardledger.rules import Rules
from wardledger.site import SettingsError, SiteSettings
from wardledger.sources.warehouse import MissingColumnError

SETTINGS_TOML = """
[scope]
service_area = "20"

[rules]
provider_id_type = '''it's {ours} \\ '''

[tables]
visits = "booking facts"

[columns.visits]
encounter_key = "contact.no`"
visit_type = "encounter_type"
encounter_type = "visit_type"
"""


def test_omitted_settings_use_defaults():
    assert SiteSettings.parse("") == SiteSettings()
    rules_toml = (
        '[rules]\napp_types = []\nhospital = "HB"\nstatus_sort_labels = [["Done", "1"]]'
    )
    expected = Rules(app_types=(), hospital="HB", status_sort_labels=(("Done", "1"),))
    assert SiteSettings.parse(rules_toml) == SiteSettings(rules=expected)


@pytest.mark.parametrize(
    "text",
    [
        "[rule]",
        '[rules]\nhospitals = "HB"',
        '[rules]\napp_types = "Nurse"',
        "[scope]\nservice_area = 10",
        '[tables]\nvisit = "a"',
        '[columns.visits]\nkey = "a"',
    ],
)
def test_rejects_unknown_setting_or_wrong_type(text):
    with pytest.raises(SettingsError):
        SiteSettings.parse(text)


def test_missing_mapped_table_or_column_raises(spark, messy):
    with pytest.raises(Exception, match="nowhere"):
        SiteSettings.parse('[tables]\nplaces = "nowhere"').open(spark, messy)
    with pytest.raises(MissingColumnError, match="nothing"):
        SiteSettings.parse('[columns.places]\nname = "nothing"').open(spark, messy)


def test_warns_when_id_type_matches_no_records(spark, messy):
    settings = SiteSettings.parse(
        '[rules]\ndepartment_id_type = "ward"\nstatus_sort_labels = []'
    )
    with pytest.warns(NoNativeRecordsWarning, match="departments"):
        site_report(spark, messy, settings)
