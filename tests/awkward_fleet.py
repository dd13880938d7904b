"""Synthetic fleet data that covers the edge cases and boundary conditions of the jobs.

Timestamps fall on the relevant gap thresholds, one microsecond either side, and across hour and
day boundaries. Values sit on rule thresholds. Every nullable column contains nulls, there are
duplicate rows and keys, and the data is heavily skewed towards one car.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import product

from tests.support import at

HOT_CAR = 1
CARS = [HOT_CAR, *range(2, 13), 2**63 - 1]

MODELS = [
    (1, "Arvo", "041"),
    (2, "ARVO ", "041"),
    (3, "Arvo", 'The "4\\4"'),
    (4, "ミル", ""),
    (5, "Unused", "Z"),
]
COLORS = [
    (1, "Black"),
    (2, "wHITE"),
    (3, " silver"),
    (4, "SILVER"),
    (5, "BLAC\N{KELVIN SIGN}"),
    (6, ""),
    (7, "CRÈME"),
    (8, "black\n"),
    (9, "crème "),
]

_GAP_SECONDS = [0, 1, 5, 5, 10, 10, 30, 60, 60, 300, 900]
_DELAY_MINUTES = [0, 0, 0, 0, 0, 0, 1, 5, 15, 30, 60, 360, 1440, 3000, -20]
_SPEEDS = [
    None,
    -15,
    0,
    14,
    15,
    45,
    90,
    91,
    100,
    120,
    121,
    121,
    140,
    151,
    151,
    199,
    200,
    255,
]
_RPMS = [None, -1, 0, 2000, 3000, 5000, 6000, 6001, 7000, 7999, 8000]
_GEARS = [None, -1, 0, 1, 3, 4, 4, 5, 6, 7]
# The last two sort differently by code point and by UTF-16 code unit.
_ID_PREFIXES = ["e", "e", "E", "é", "\U0001f697", "\uff45"]

# Synthetic, deliberately malformed payloads.
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "unit reboot",
    "null",
    "7",
    '"text"',
    "[]",
    "{",
    "{'speed': 130}",
]
_EXTRA_FIELD_NAMES = [
    "speed",
    "rpm",
    "car_id",
    "event_time",
    "SPEED",
    r"na\u00efve \"x\"",
]
_WRONG_TYPE_VALUES = [
    '"87"',
    "87.5",
    "3.0",
    "1e2",
    "true",
    "[1]",
    '{"speed":1}',
    str(2**31),
    str(2**70),
]


def tables(seed):
    rng = random.Random(seed)
    fleet = {
        "car_models": MODELS,
        "car_colors": COLORS,
        "cars": [
            (HOT_CAR, 100, 1, 1),
            *((car_id, *_random_car_state(rng)) for car_id in [*CARS[3:], 50]),
        ],
        "car_changes": _generate_changes(rng),
        "sensor_readings": _generate_readings(rng) + _generate_engine_readings(rng),
        "sensor_messages": _messages(rng, with_names=False),
        "enriched_messages": _messages(rng, with_names=True),
        "alert_messages": _messages(rng, with_names=True),
    }
    fleet["enriched_log"] = _simulate_unreliable_delivery(rng, fleet["sensor_messages"])
    fleet["alert_log"] = _simulate_unreliable_delivery(rng, fleet["enriched_log"])
    return fleet


def _simulate_unreliable_delivery(rng, messages):
    """Forward messages with random drops, duplicates and delays, including negative delays."""
    delays = [
        timedelta(microseconds=n) for n in (-1, 0, 999, 1000, 2_000_000, 4_000_000_000)
    ]
    delivered = [row for row in messages for _ in range(rng.choice([0, 1, 1, 1, 2, 3]))]
    return [
        (i, time + rng.choice(delays), value)
        for i, (_, time, value) in enumerate(delivered, -5)
    ]


def _random_car_state(rng):
    return (
        rng.choice([None, *range(100, 130)]),
        rng.choice([None, 99, 1, 1, 2, 2, 3, 3, 4, 4]),
        rng.choice([None, 99, *range(1, 9)]),
    )


def _generate_changes(rng):
    changes = []
    for change_id in rng.sample(range(1000), 140):
        is_hot_key = rng.random() < 0.7
        car_id = HOT_CAR if is_hot_key else rng.choice([*CARS, 60, 61])
        state = (
            rng.choice([(100, 1, 1), (100, 1, None)])
            if is_hot_key
            else _random_car_state(rng)
        )
        changed_at = at(
            hours=rng.randrange(0, 100, 3), minutes=rng.choice([-5, -1, 0, 0, 1])
        )
        changes.append((change_id, car_id, changed_at, rng.random() < 0.2, *state))
    return changes + rng.sample(changes, 10)


def _generate_readings(rng):
    rows = []
    for _ in range(70):
        car_id = HOT_CAR if rng.random() < 0.4 else rng.choice([None, *CARS])
        hour = rng.choice([0, 1, 2, 6, 24, 25, 48, 72, 96])
        time = at(hours=hour, minutes=-rng.randrange(0, 20, 5))
        measures = None
        for _ in range(rng.randrange(1, 25)):
            if measures is None or rng.random() < 0.45:
                measures = rng.choice(_SPEEDS), rng.choice(_RPMS), rng.choice(_GEARS)
            event_time = time + timedelta(microseconds=rng.choice([0, 0, 0, 0, 1, -1]))
            received_at = time + timedelta(minutes=rng.choice(_DELAY_MINUTES))
            event_id = rng.choice(_ID_PREFIXES) + str(rng.randrange(400))
            if rng.random() < 0.04:
                event_id = rng.choice([None, "", " "])
            if rng.random() < 0.04:
                event_time = None
            rows.append((event_id, event_time, car_id, *measures, received_at))
            time += timedelta(seconds=rng.choice(_GAP_SECONDS))
    conflicts = [
        (*row[:3], rng.choice(_SPEEDS), None, *row[5:]) for row in rng.sample(rows, 30)
    ]
    rows += conflicts + rng.sample(rows, 40) + _generate_boundary_readings()
    rng.shuffle(rows)
    return rows


def _generate_boundary_readings():
    """Generate readings with min/max int32 values and pre-epoch event times."""
    limits = product([-(2**31), 2**31 - 1], repeat=3)
    return [
        (
            None,
            datetime(1969, 12, 31, 23, 59, second),
            CARS[-1],
            *measures,
            at(hours=-1),
        )
        for second, measures in enumerate(limits)
    ]


def _generate_engine_readings(rng):
    """Generate readings where rpm is roughly linear in speed, plus outliers and fault codes."""
    pairs = [(speed, 800 + 40 * speed + rng.randrange(50)) for speed in range(30, 90)]
    pairs += [(60, 7900), (60, 65535), (60, 20000)]
    times = (at(hours=40, seconds=7 * index) for index in range(len(pairs)))
    return [(None, time, HOT_CAR, *pair, 2, time) for pair, time in zip(pairs, times)]


def _random_timestamp_token(rng, time):
    if time is None:
        return rng.choice(
            ["null", '"no clock"', '"2025"', '"1741478400"', "1741478400.5"]
        )
    return rng.choice(
        [
            f'"{time}"',
            f'"{time.isoformat()}Z"',
            f'"{(time + timedelta(hours=5, minutes=30)).isoformat()}+05:30"',
            str(int((time - at()).total_seconds()) + 1_741_478_400),
        ]
    )


def _generate_payload(rng, reading, with_names):
    fields = dict(
        zip(["event_id", "event_time", "car_id", "speed", "rpm", "gear"], reading)
    )
    if with_names:
        _, fields["brand_name"], fields["model_name"] = rng.choice(
            [*MODELS, (0, None, None)]
        )
        _, fields["color_name"] = rng.choice([*COLORS, (0, None)])
        fields["expected_gear"] = rng.choice(
            [None, 4, 4.5, fields["gear"], fields["gear"]]
        )
    tokens = {name: json.dumps(value, default=str) for name, value in fields.items()}
    tokens["event_time"] = _random_timestamp_token(rng, fields["event_time"])

    pairs = [pair for pair in tokens.items() if pair[1] != "null" or rng.random() < 0.5]
    if rng.random() < 0.15:
        name = rng.choice(_EXTRA_FIELD_NAMES)
        pairs.append(
            (
                name,
                rng.choice(
                    _WRONG_TYPE_VALUES[:7]
                    if name == "event_time"
                    else _WRONG_TYPE_VALUES
                ),
            )
        )
    rng.shuffle(pairs)
    payload = (
        "{"
        + rng.choice([",", ",\n "]).join(f'"{name}": {token}' for name, token in pairs)
        + "}"
    )
    if rng.random() < 0.06:
        corrupted = [
            payload[:-1],
            payload[:25],
            f"[{payload}]",
            payload + " x",
            payload * 2,
        ]
        return rng.choice([*_MALFORMED_PAYLOADS, *corrupted, "{}"])
    return payload


def _messages(rng, with_names):
    readings = _generate_readings(rng)
    ids = rng.sample(range(-50, 5000), len(readings))
    return [
        (i, row[-1], _generate_payload(rng, row, with_names))
        for i, row in zip(ids, readings)
    ]
