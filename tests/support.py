"""Helpers for building small test tables and comparing results with reference SQL queries."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from odoflow import schemas
from odoflow.operators.lookup import BROADCAST_SETTING
from odoflow.session import session_settings
from odoflow.streaming.runtime import RunOptions

BASE_TIME = datetime(2025, 3, 9)
NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SQL_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "FLOAT": "float",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def at(**offset):
    """Return the UTC timestamp at the given offset from `BASE_TIME`."""
    return BASE_TIME + timedelta(**offset)


def make_message(message_id, received_at=BASE_TIME, **fields):
    """Build a topic message row with the given fields as its JSON payload."""
    return message_id, received_at, json.dumps(fields, default=str)


def write_rows(path, schema, rows):
    """Write tuples as one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir, **tables):
    """Write all fleet tables to `data_dir`; tables not provided are written empty."""
    for name, schema in schemas.TABLES.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each fleet table."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(df.collect())


def sort_rows(rows):
    def sort_key(row):
        non_floats = [
            (value is None, value)
            for value in row
            if not isinstance(value, float | None)
        ]
        return (
            [value is None for value in row],
            non_floats,
            [v for v in row if isinstance(v, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame's columns, types and rows match the query's result in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [_SQL_TYPES.get(str(dtype)) for dtype in expected.types]
        expected_dtypes = list(zip(expected.columns, types))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df.collect(), expected.fetchall())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute a DataFrame and count all shuffle records written. It must not have run before."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


class MicroBatchRunner:
    """Run a streaming job one micro-batch at a time, restarting it for each batch."""

    def __init__(self, spark, work_dir, job, schema=schemas.MESSAGE):
        self.inbox = work_dir / "inbox"
        self.progress = work_dir / "progress"
        self.inbox.mkdir()
        self.job = job
        self.schema = schema
        self.n_sent = 0
        self.stream = spark.readStream.schema(schema).parquet(str(self.inbox))

    def deliver(self, *rows):
        staging_path = self.inbox / "_unfinished"
        write_rows(staging_path, self.schema, rows)
        staging_path.rename(self.inbox / f"{self.n_sent}.parquet")
        self.n_sent += 1

    def start(self, follow=False):
        settings = {"spark.sql.shuffle.partitions": "3"}
        return self.job(
            self.stream, RunOptions(str(self.progress), follow, settings=settings)
        )

    def send(self, *rows):
        self.deliver(*rows)
        query = self.start()
        query.awaitTermination()
        return query

    def lose_last_commit(self):
        """Simulate a crash after the output is written but before the checkpoint is committed."""
        for name in (f"{self.n_sent - 1}", f".{self.n_sent - 1}.crc"):
            (self.progress / "commits" / name).unlink()
