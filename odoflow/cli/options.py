"""Command-line option definitions shared by all commands."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from odoflow.catalog import QUERIES
from odoflow.functions.rules import DEFAULT_RULES, AlertRules
from odoflow.sources.topics import open_topic
from odoflow.streaming.counters import ALLOWED_LATENESS
from odoflow.streaming.notifications import COOLDOWN


class Command(NamedTuple):
    """A job and its `OPTIONS` keys. Help text is the docstring of `described_by`, else of `run`."""

    name: str
    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[str] = ()
    described_by: Callable | None = None


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _required_option(metavar: str, text: str, **kwargs) -> dict:
    return {"required": True, "metavar": metavar, "help": text, **kwargs}


def _int_option(default: int, text: str) -> dict:
    return {
        "type": int,
        "default": default,
        "metavar": "N",
        "help": f"{text} (default {default})",
    }


def _minutes_option(default: timedelta | None, text: str) -> dict:
    return {"type": minutes, "default": default, "metavar": "MINUTES", "help": text}


def _topic_option(role: str) -> dict:
    return _required_option(
        "TOPIC", f"{role}: a folder or kafka://host:port/name", type=open_topic
    )


OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "--data": _required_option("DIR", "folder of the fleet's tables"),
    "--dimensions": _required_option(
        "DIR", "folder of the cars, car_models and car_colors tables"
    ),
    "--readings": _required_option("PATH", "Parquet table of sensor readings"),
    "--changes": _required_option("PATH", "Parquet table of fleet changes"),
    "--table": _required_option("DIR", "folder of the table that the job keeps"),
    "--catalogue": {
        "metavar": "PATH",
        "help": "Parquet catalogue (default: the built-in one)",
    },
    "--output": {
        "metavar": "DIR",
        "help": "write a new Parquet table here instead of printing",
    },
    "--board": {
        "metavar": "DIR",
        "help": "keep the counters in this table instead of printing",
    },
    "--fleet": {
        "metavar": "DIR",
        "help": "first store the dimensions found in this folder",
    },
    "--preview": {"action": "store_true", "help": "print up to 20 rows"},
    "--count": _int_option(20, "number of cars"),
    "--seed": _int_option(0, "seed of the drawn values"),
    "--number": _required_option(
        "N", "number of this run; a finished one is not repeated", type=int
    ),
    "--time": {
        "type": instant,
        "help": "ISO event time, UTC unless it has a zone (default: now)",
    },
    "--through": _required_option(
        "DATE", "last UTC day that has fully arrived", type=date.fromisoformat
    ),
    "--source": _topic_option("topic to read"),
    "--target": _topic_option("topic to write"),
    "--enriched": _topic_option("enriched topic"),
    "--alerts": _topic_option("alert topic"),
    "--checkpoint": _required_option("DIR", "shared folder for the job's progress"),
    "--follow": {"action": "store_true", "help": "keep running after catching up"},
    "--interval": {
        "default": "0 seconds",
        "help": "time between batches when following",
    },
    "--restarts": _int_option(
        0, "restarts from saved progress before a failure ends the job"
    ),
    "--hot-cars": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "salt only these car ids",
    },
    "--speed-limit": _int_option(
        DEFAULT_RULES.speed_limit, "greatest speed that is no alert"
    ),
    "--rpm-limit": _int_option(
        DEFAULT_RULES.rpm_limit, "greatest rpm that is no alert"
    ),
    "--gear-slack": _int_option(
        DEFAULT_RULES.gear_slack, "allowed distance from the expected gear"
    ),
    "--slide": _minutes_option(
        None, "start a window this often (default: windows do not overlap)"
    ),
    "--lateness": _minutes_option(
        ALLOWED_LATENESS, "how long a window stays open after its end"
    ),
    "--cooldown": _minutes_option(
        COOLDOWN, "least time between two notifications about a car"
    ),
}

RULE_OPTIONS = ("--speed-limit", "--rpm-limit", "--gear-slack")


def build_alert_rules(arguments: Namespace) -> AlertRules:
    return AlertRules(arguments.speed_limit, arguments.rpm_limit, arguments.gear_slack)
