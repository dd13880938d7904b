import inspect
import os
import subprocess
import sys
from pathlib import Path

import pytest

import odoflow
from odoflow import schemas
from odoflow.catalog import QUERIES
from odoflow.cli import main, streams
from odoflow.functions.counters import sum_aggs
from odoflow.plans.quality.reconciliation import DELIVERY_COUNTS
from odoflow.specs import load_spec_sql
from tests.support import assert_matches_sql, at, make_message, write_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands `~` to the test's temp directory and returns the exit code."""
    return lambda command: main(command.replace("~", str(tmp_path)).split())


def collect_delivery_totals(spark, report_path):
    windows = spark.read.parquet(str(report_path))
    return sorted(windows.groupBy("topic").agg(*sum_aggs(*DELIVERY_COUNTS)).collect())


def test_pipeline_jobs_run_as_separate_commands(spark, run, tmp_path, capsys):
    commands = [
        "load-models --dimensions ~/dims",
        "load-colors --dimensions ~/dims --preview",
        "build-cars --dimensions ~/dims --count 200",
        "publish-sample --dimensions ~/dims --target ~/sensor --time 2025-05-15T08:00",
        "publish-sample --dimensions ~/dims --target ~/sensor --time 2025-05-15T10:20+02:00",
        "enrich --dimensions ~/dims --source ~/sensor --target ~/enriched --checkpoint ~/a",
        "detect-alerts --source ~/enriched --target ~/alerts --checkpoint ~/b",
        "count-alerts --source ~/alerts --board ~/counters",
        "count-alerts --source ~/alerts",
        "reconcile --dimensions ~/dims --source ~/sensor --enriched ~/enriched --alerts ~/alerts"
        " --output ~/report",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert "Pink" in capsys.readouterr().out

    counters = spark.read.parquet(str(tmp_path / "counters")).collect()
    assert sorted(f"{row.window_start:%H:%M}" for row in counters) == ["08:00", "08:15"]
    n_alerts = sum(row.num_of_rows for row in counters)
    assert collect_delivery_totals(spark, tmp_path / "report") == [
        ("alert_log", n_alerts, n_alerts, 0, 0, 0),
        ("enriched_log", 400, 400, 0, 0, 0),
    ]


def test_chain_rerun_is_idempotent(spark, run, awkward, tmp_path):
    topic_args = f"--dimensions ~/d --source {awkward}/sensor_messages.* --enriched ~/e --alerts ~/a"
    for _ in range(2):
        assert (
            run(
                f"chain {topic_args} --fleet {awkward} --checkpoint ~/c --board ~/counters"
            )
            == 0
        )
    counters = spark.read.parquet(str(tmp_path / "counters"))
    assert_matches_sql(counters, load_spec_sql("stream_chain"), awkward)

    assert run(f"reconcile {topic_args} --speed-limit 80 --output ~/report") == 0
    alerts, enriched = collect_delivery_totals(spark, tmp_path / "report")
    assert enriched[3:] == (0, 0, 0) and (alerts.n_repeated, alerts.n_unexpected) == (
        0,
        0,
    )
    assert alerts.n_missing == alerts.n_expected - alerts.n_found > 0


def test_count_alerts_prints_all_windows_without_truncation(tmp_path):
    alerts = [
        make_message(n, event_time=at(hours=30 - n), color_name="Black")
        for n in range(25)
    ]
    write_rows(tmp_path / "alerts" / "part.parquet", schemas.MESSAGE, alerts)
    # Console output is written by the JVM, so run the command in a subprocess to capture it.
    settings = (
        "ui.enabled=false",
        "sql.session.timeZone=UTC",
        "sql.shuffle.partitions=2",
    )
    conf_args = " ".join(f"--conf spark.{setting}" for setting in settings)
    stdout = subprocess.run(
        [
            sys.executable,
            "-m",
            "odoflow",
            "count-alerts",
            "--source",
            str(tmp_path / "alerts"),
        ],
        cwd=Path(odoflow.__file__).parent.parent,
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{conf_args} pyspark-shell"},
        capture_output=True,
        text=True,
        check=True,
    ).stdout
    rows = [
        line.replace(" ", "").split("|")[1:5]
        for line in stdout.splitlines()
        if "|" in line
    ]
    assert rows[0] == ["window_start", "window_end", "num_of_rows", "num_of_black"]
    hours = [f"{at(hours=n):%Y-%m-%d%H}" for n in range(6, 31)]
    assert rows[1:] == [[f"{hour}:00:00", f"{hour}:15:00", "1", "1"] for hour in hours]


def test_batch_commands_succeed(run, awkward, tmp_path):
    readings_arg = f"--readings {awkward}/sensor_readings.*"
    commands = [
        f"load-models --dimensions ~/dims --catalogue {awkward}/car_models.parquet",
        f"load-colors --dimensions ~/dims --catalogue {awkward}/car_colors.parquet",
        f"merge-cars --dimensions ~/dims --changes {awkward}/car_changes.parquet",
        f"publish-readings {readings_arg} --target ~/sensor",
        f"backfill {readings_arg} --dimensions ~/dims --table ~/enriched",
        f"park-unmatched {readings_arg} --dimensions {awkward} --table ~/holding --number 1",
        "retry-unmatched --dimensions ~/dims --table ~/holding --number 1",
        f"load-car-days {readings_arg} --table ~/days --through 2025-03-10",
        "show-car-days --table ~/days",
        f"track-sightings {readings_arg} --table ~/sightings --checkpoint ~/a",
        "show-silences --table ~/sightings",
        "track-bursts --source ~/sensor --table ~/bursts --checkpoint ~/b",
        "show-bursts --table ~/bursts",
        f"publish-readings {readings_arg} --target ~/relayed",
        f"repair --source ~/sensor --enriched ~/relayed --alerts ~/relayed --dimensions {awkward}",
        "latency --source ~/sensor --enriched ~/relayed --alerts ~/relayed",
        f"query sensor_health --data {awkward} --output ~/health",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert list((tmp_path / "holding" / "recovered" / "batch_no=1").glob("*.parquet"))


@pytest.mark.parametrize("name", streams.JOBS)
def test_streaming_command_arguments_match_job_signature(
    run, monkeypatch, awkward, name
):
    start_job, options = streams.JOBS[name]
    calls = []

    def record_call(*args, **kwargs):
        calls.append(inspect.signature(start_job).bind(*args, **kwargs))

    monkeypatch.setitem(streams.JOBS, name, (record_call, options))
    monkeypatch.setattr(streams, "supervise", lambda jobs, *_: jobs[0]())
    path_options = {
        "--source",
        "--readings",
        "--target",
        "--table",
        "--checkpoint",
        "--dimensions",
    }
    assert (
        run(
            " ".join(
                [
                    name,
                    *(f"{option} {awkward}" for option in path_options & set(options)),
                ]
            )
        )
        == 0
    )
    assert len(calls) == 1


def test_failed_commands_exit_with_code_1(run, tmp_path, caplog):
    write_tables(tmp_path / "tables", sensor_messages=[make_message(1, speed=130)])
    assert run("publish-sample --dimensions ~/missing --target ~/sensor") == 1
    assert (
        run(
            "enrich --dimensions ~/missing --source ~/tables --target ~/t --checkpoint ~/a"
        )
        == 1
    )

    # Synthetic test data: an intentionally corrupt Parquet file.
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "broken.parquet").write_text("not Parquet")
    assert run("detect-alerts --source ~/topic --target ~/t --checkpoint ~/b") == 1
    assert "detect-alerts failed" in caplog.text


def test_queries_command_lists_all_queries_with_descriptions(run, capsys):
    assert run("queries") == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
