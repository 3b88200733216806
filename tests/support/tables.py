"""Helpers for writing small input tables and comparing results regardless of row order."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tieout.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def day(day_of_month: float) -> datetime:
    """Return the UTC timestamp for a day of March 2025; a fraction sets the time of day."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=day_of_month - 1)


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_rows(**folders_by_group: list[str]) -> list[dict]:
    return [
        {"folder": folder, "group_name": name, "group_pos": position}
        for name, folders in folders_by_group.items()
        for position, folder in enumerate(folders, start=1)
    ]


def run_sql(sql: str, data_dir: str | None = None, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the tables in `data_dir`; `tables` adds or overrides by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS.keys() - tables.keys() if data_dir else []:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def row_multiset(result: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each normalized row, for order-independent comparison."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in result)


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return round(value, 12) if isinstance(value, float) else value
