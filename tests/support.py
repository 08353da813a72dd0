"""Helpers that build small inputs and compare results."""

import json
import math
import shutil
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from listinglake.scale.joins import BROADCAST_BYTES_SETTING
from listinglake.scale.ranking import SLICE_ROWS_SETTING
from listinglake.warehouse.schemas import AGENCY, DOCUMENTS, TOPIC, WAREHOUSE_TABLES

ALL_TABLES = (DOCUMENTS, TOPIC, AGENCY, *WAREHOUSE_TABLES)

EARLIER = datetime(2025, 3, 1, 2, 0)
NOW = datetime(2026, 1, 1)

# Force large-scale query plans on small inputs: disable broadcasts, salt joins and split groups.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES_SETTING: "-1",
    SLICE_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_isolated_session(spark, settings: dict[str, str]):
    """Create a session with its own configuration and temp views on the same SparkContext."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def make_arrow_table(ddl: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    columns = [column.split() for column in ddl.split(",")]
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, ddl: str, rows: list):
    return spark.createDataFrame(make_arrow_table(ddl, rows), ddl)


def evaluate(spark, column_fn, inputs: list, data_type: str = "string") -> list:
    """Apply a column function to each input and collect the results."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(column_fn(df["value"])).collect()]


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def write_export(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all twelve tables as Parquet. Tables missing from `tables` are written empty."""
    for schema in ALL_TABLES:
        table = make_arrow_table(schema.ddl, tables.get(schema.name, []))
        pq.write_table(table, data_dir / f"{schema.name}.parquet")
    return str(data_dir)


def expire_superseded(table) -> None:
    """Simulate a retention policy by deleting a test table's superseded directories."""
    for path in table.superseded():
        shutil.rmtree(path.removeprefix("file:"))


def make_listing_json(listing_id, price="2 tỷ", **overrides) -> str:
    """Return a complete synthetic listing as JSON."""
    document = {
        "_id": listing_id,
        "Link": "https://listings.example/ban-nha-rieng/pr1",
        "Mức giá": price,
        "Diện tích": "50 m²",
        "Số phòng ngủ": "2 phòng",
        "Địa chỉ": "Số 5, Khu 1, Sông Mây",
        "Huyện": "Khu 1",
        "Latitude": 10.5,
        "Longitude": 106.5,
    }
    return json.dumps(document | overrides)


def make_silver_row(listing_id: str, price: float | None = 1e9, **overrides) -> dict:
    row = {
        "id": listing_id,
        "price": price,
        "data_quality_score": 1.0,
        "processed_at": EARLIER,
    }
    return row | overrides


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the exported tables in `data_dir`."""
    with duckdb.connect() as connection:
        for schema in ALL_TABLES:
            path = Path(data_dir, f"{schema.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(schema.name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order can differ.
    """
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_is_close, actual_row, expected_row)), (actual_row, expected_row)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.9e}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
