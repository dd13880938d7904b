"""Range checks and alert rules for sensor readings."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive (min, max) range reported by a working sensor.
NORMAL_RANGES = {"speed": (0, 199), "rpm": (0, 7999), "gear": (0, 6)}
MEASURES = tuple(NORMAL_RANGES)

KMH_PER_GEAR = 30


def in_normal_range(*measures: str) -> Column:
    """Check whether all given measures are in their normal range; null if undetermined."""
    return reduce(
        operator.and_, (F.col(name).between(*NORMAL_RANGES[name]) for name in measures)
    )


def expected_gear() -> Column:
    """Return the expected gear: `speed` / 30, rounded half away from zero.

    Adding half a step and truncating is equivalent to `round`, but avoids allocating a decimal
    for every row.
    """
    speed = F.col("speed")
    gear_steps = (speed + F.signum(speed) * (KMH_PER_GEAR / 2)) / KMH_PER_GEAR
    return gear_steps.cast("long").cast("double")


@dataclass(frozen=True)
class AlertRules:
    """Alert thresholds for readings. A value equal to a threshold does not trigger an alert.

    The rules read the columns `speed`, `rpm`, `gear` and `expected_gear`.
    """

    speed_limit: int = 120
    rpm_limit: int = 6000
    gear_slack: int = 0

    def speeding(self) -> Column:
        return F.col("speed") > self.speed_limit

    def wrong_gear(self) -> Column:
        return (
            F.abs(F.col("expected_gear").cast("double") - F.col("gear"))
            > self.gear_slack
        )

    def over_revving(self) -> Column:
        return F.col("rpm") > self.rpm_limit

    def by_name(self) -> dict[str, Column]:
        """Return each rule's predicate by name. A predicate is null if any input is null."""
        return {
            "speed": self.speeding(),
            "gear": self.wrong_gear(),
            "rpm": self.over_revving(),
        }

    def is_alert(self) -> Column:
        """Return true if any rule is triggered, even when the others evaluate to null."""
        return reduce(operator.or_, self.by_name().values())


DEFAULT_RULES = AlertRules()
