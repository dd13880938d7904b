"""Test that queries with a SQL spec return exactly the specified result."""

import pytest
from pyspark.sql import DataFrameWriter

from odoflow.catalog import QUERIES
from odoflow.session import session_settings
from odoflow.specs import has_spec, load_spec_sql
from tests.support import NO_BROADCAST_CONF, assert_matches_sql, get_executed_plan

QUERIES_WITH_SPEC = [name for name in QUERIES if has_spec(name)]
QUERIES_WITHOUT_SPEC = [name for name in QUERIES if not has_spec(name)]


def assert_scalable_plan(df):
    plan = get_executed_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(autouse=True)
def check_stored_plans(monkeypatch):
    """Check the plan of every Parquet write, since jobs that materialize results return only a scan."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SPEC)
def test_query_without_spec_returns_no_rows_for_empty_tables(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        "driver_car_pools",
        "driver_scorecard",
        "enrich_as_of",
        "enrich_keep_unmatched",
        "rolling_car_alerts",
        "stream_enrich",
        "stream_fused_counters",
        "stream_overrev_then_speeding",
    ],
)
def test_query_matches_spec_with_broadcast_joins_disabled(spark, awkward, name):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(QUERIES[name](spark, awkward), load_spec_sql(name), awkward)
