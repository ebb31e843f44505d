"""Helpers for building small test warehouses and comparing results."""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger.crosscheck import build_statement
from wardledger.operators.skew import HOT_GROUP_ROWS_SETTING, MIN_INPUT_BYTES_SETTING
from wardledger.plans.scope import ReportScope
from wardledger.sources.schemas import TABLES

Tables = dict[str, list[dict]]

# Settings that force small tables through the code paths intended for large inputs.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_GROUP_ROWS_SETTING: "40",
    MIN_INPUT_BYTES_SETTING: "0",
}


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a Parquet file with the named table's schema. Missing columns are null."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name])), path
    )


def write_warehouse(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all warehouse tables to a folder. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def ledger_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build default charges keyed 1, 2, ..., overriding the leading `columns` with each row."""
    foreign_keys = [
        name for name in TABLES["billing_transactions"].names[1:-1] if "key" in name
    ]
    defaults = dict.fromkeys([*foreign_keys, "quantity"], 1)
    defaults |= {"transaction_type": "Charge", "billing_system": "Professional"}
    transactions = [defaults | dict(zip(columns.split(), row)) for row in rows]
    for key, transaction in enumerate(transactions, 1):
        amount = transaction["amount"]
        transaction |= {
            "transaction_key": key,
            "amount": None if amount is None else Decimal(amount),
        }
    return transactions


def read_table(folder: str, name: str) -> list[dict]:
    """Read a warehouse table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB against a warehouse folder."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def build_scoped_statement(name: str, scope: ReportScope) -> str:
    """Build a cross-check SQL statement for a custom report window and service area."""
    date_key_exprs = ", ".join(
        f"max(date_key) FILTER (date_value = DATE '{day}') AS {column}"
        for column, day in [("first_key", scope.start), ("last_key", scope.end)]
    )
    departments_sql = (
        f"SELECT * FROM departments WHERE service_area_id = '{scope.service_area}'"
    )
    return build_statement(
        name,
        {
            "report_scope": f"SELECT {date_key_exprs} FROM dates",
            "area_departments": departments_sql,
        },
    )


def tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows and duplicate counts match in any order, comparing floats approximately."""
    actual = Counter(actual)
    expected = Counter(expected)
    extra = sorted((actual - expected).elements(), key=_non_float_sort_key)
    missing = sorted((expected - actual).elements(), key=_non_float_sort_key)
    message = f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    assert len(extra) == len(missing), message
    for actual_row, expected_row in zip(extra, missing):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row, message


def assert_matches_sql(result_df: DataFrame, folder: str, name: str) -> int:
    """Assert that a DataFrame matches the named SQL cross-check, and return its row count."""
    actual = result_df.toArrow()
    expected = run_sql(folder, build_statement(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(tuples(actual), tuples(expected))
    return actual.num_rows


@contextmanager
def fail_on_call(
    monkeypatch: pytest.MonkeyPatch,
    owner: type,
    method: str,
    call: int = 1,
    after: bool = False,
) -> Iterator[None]:
    """Inject a failure just before or after the nth call to a method, and assert it is raised."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError("simulated stop")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def get_planned_shuffles(df: DataFrame) -> list[tuple[list[str], str]]:
    """Return the input columns and partitioning of each shuffle in the physical plan, bottom-up."""
    with redirect_stdout(StringIO()) as explain_output:
        df.explain("formatted")
    plan = re.sub(r"#\d+L?", "", explain_output.getvalue())
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan
    )
    return [(columns.split(", "), partitioning) for columns, partitioning in exchanges]
