"""A small synthetic test dataset covering ties, boundary values, nulls and malformed text.

Timestamps span a leap day, a month boundary and the start of daylight saving time in the test session's time zone.
Values are sampled from short lists so that duplicate values and timestamps are common.
"""

import math
import random
from datetime import datetime, timedelta

from loadcast.functions.timegrid import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    SLOT,
    datetime_range,
)

REGIONS = ["1", "01", " 1", "2", "3", "4", "5", "6", "Süd/Ost 😀", ""]
LAST_TICK = datetime(2024, 3, 10, 9, 30)
_LOADS = [None, 0.0, -0.0, -12.5, 100.0, 100.0, 100.25, 101.0, 103.5, 250.0, 4000.0]
_TEMPERATURES = [None, -99.9, -3.0, 0.0, 7.5, 17.5, 18.0, 25.0]
_OFF_GRID_OFFSETS = [MICROSECOND, SECOND, 7 * MINUTE, SLOT - MICROSECOND]

_LINE_TIMES = [
    "2021-03-14 02:30:00",
    "2021-03-14 02:30:00.000",
    "2021-03-14 02:30:59.500",
    "2020-02-29 00:00:00",
    "2021-02-29 00:00:00",
    "2021-03-01 24:00:00",
    "2021-03-01 00:00:60",
    "0000-01-01 00:00:00",
    "2021-03-01T00:00:00",
    "2021-03-01 00:00:00.5",
    "2021-03-01 00:00:00\n",
    " 2021-03-01 00:00:00",
    "2021-03-01",
    "",
]
_LINE_REGIONS = ["1", "01", " 1", "x" * 64, "x" * 65, "😀" * 64, '"1"', ""]
_LINE_VALUES = [
    "",
    "1.5",
    "-0",
    "4.0E+02",
    "1e-400",
    "1e400",
    "NaN",
    "n/a",
    "12,5",
    "1.",
    ".5",
    "+1",
    "1 ",
    "1d",
    "١",
]
_LINE_FLAGS = ["0", "-7", "000000001", "1234567890", "", "1.0", "+1"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, in the column order of `TABLE_SCHEMAS`."""
    rng = random.Random(seed)
    recent_slots = datetime_range(
        datetime(2024, 2, 28, 20), datetime(2024, 3, 1, 4)
    ) + datetime_range(LAST_TICK - 2 * DAY, LAST_TICK)
    live_slots = (
        datetime_range(datetime(2023, 3, 10, 8), datetime(2023, 3, 10, 12))
        + recent_slots
    )
    live_and_future_slots = live_slots + datetime_range(
        LAST_TICK + SLOT, LAST_TICK + 7 * HOUR
    )
    history_slots = [
        ts
        for year in (2019, 2020)
        for start in (
            datetime(year, 1, 1),
            datetime(year, 2, 28, 23),
            datetime(year, 3, 1, 2),
        )
        for ts in datetime_range(start, start + 2 * HOUR)
    ]
    return {
        "demand_real": _generate_demand(rng, REGIONS, live_slots)
        + [(LAST_TICK + 3 * MINUTE, "late starter", None)],
        "temperature_real": _generate_temperature(
            rng, REGIONS[:-3] + ["", "7"], live_and_future_slots
        ),
        "demand_history": _generate_demand(
            rng, ["1", "01", "2", "", "Süd/Ost 😀", "no readings"], history_slots
        ),
        "temperature_history": _generate_temperature(rng, REGIONS[:4], history_slots),
        "history_lines": _generate_history_lines(rng),
        "demand_feed": _feed(
            rng, live_and_future_slots, lambda: (rng.choice([*_LOADS, math.nan]),)
        ),
        "temperature_feed": _feed(
            rng,
            live_and_future_slots,
            lambda: (
                rng.choice([*_TEMPERATURES, math.nan]),
                rng.choice([0, 0, 3, None]),
            ),
        ),
        "forecast_runs": _generate_forecast_runs(rng),
        "run_logs": _generate_run_log(rng),
        "model_store": _generate_model_archive(rng),
        "region_lookup": [
            (1, "North", 50.0, 179.5),
            (2, "North", 50.0, -179.5),
            (3, None, 50.0, 178.5),
            (4, " padded ", 50.0, 178.5),
            (5, "Unplaced", None, 3.0),
            (6, "Antipode", -50.0, -0.5),
            (7, "Pole", 90.0, 0.0),
            (-8, "Silent", 50.0, 179.4),
        ],
        "step_lookup": [(1, "features"), (2, "training")],
    }


def _generate_demand(
    rng: random.Random, regions: list[str], slots: list[datetime]
) -> list[tuple]:
    rows = []
    for region in regions:
        load = 100.0
        reading_prob = rng.choice([0.5, 0.9, 1])
        repeat_prob = rng.choice([0.1, 0.7, 0.98])
        for slot in slots:
            offsets = [timedelta(0)] * (rng.random() < reading_prob) + [
                delta for delta in _OFF_GRID_OFFSETS if rng.random() < 0.05
            ]
            for offset in offsets:
                load = load if rng.random() < repeat_prob else rng.choice(_LOADS[1:])
                rows.append(
                    (slot + offset, region, load if rng.random() < 0.93 else None)
                )
    return rows


def _generate_temperature(
    rng: random.Random, regions: list[str], slots: list[datetime]
) -> list[tuple]:
    rows = []
    for region in regions:
        reading_prob = rng.choice([0.25, 0.8, 0.95])
        for hour in (
            slot for slot in slots if slot.minute == 0 and rng.random() < reading_prob
        ):
            offsets = {
                rng.choice([timedelta(0)] * 6 + [30 * MINUTE, HOUR - MICROSECOND])
            }
            offsets |= {20 * MINUTE} if region == "2" and rng.random() < 0.3 else set()
            rows += [
                (hour + offset, region, rng.choice(_TEMPERATURES), rng.randint(-1, 2))
                for offset in sorted(offsets)
            ]
    return rows


def _generate_history_lines(rng: random.Random) -> list[tuple]:
    def sample_field(choices: list[str]) -> str:
        return rng.choice(choices[:4] if rng.random() < 0.7 else choices)

    rows = []
    for line_id in rng.sample(range(-50, 5000), 700):
        series = rng.choice(["demand"] * 8 + ["temperature"] * 8 + ["Demand", ""])
        fields = [
            sample_field(choices)
            for choices in (_LINE_TIMES, _LINE_REGIONS, _LINE_VALUES, _LINE_FLAGS)
        ] + ["", ""]
        field_count = rng.choice(
            [4 if series == "temperature" else 3] * 20 + [0, 1, 2, 3, 4, 5, 6]
        )
        line = "\t".join(fields[:field_count]) + rng.choice(
            ["", "", "\r", "\r", "\r\r"]
        )
        rows.append((line_id, series, f"file{line_id % 3}.txt", line))
    return rows


def _feed(rng: random.Random, slots: list[datetime], generate_values) -> list[tuple]:
    rows = []
    for write_id in rng.sample(range(5000), 600):
        slot = rng.choice(
            [
                LAST_TICK,
                rng.choice(slots[:12]),
                rng.choice(slots),
                rng.choice(slots[-45:]),
            ]
        )
        event_time = rng.choice([slot] * 12 + [slot + 7 * MINUTE, None])
        received_at = LAST_TICK + 5 * MINUTE * rng.randint(-100, 200)
        row = (
            event_time,
            rng.choice(REGIONS[:3] * 3 + REGIONS + [None]),
            *generate_values(),
            received_at,
            write_id,
        )
        rows += [row] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _generate_forecast_runs(rng: random.Random) -> list[tuple]:
    rows = {}
    for region in REGIONS[:5] + ["no readings"]:
        for start in datetime_range(LAST_TICK - 8 * HOUR, LAST_TICK + 2 * SLOT):
            for _ in range(rng.choice([0, 1, 1, 2])):
                finished_at = start + SLOT * rng.choice([0, 1, 2, 40])
                for lead_time in [SLOT * slot for slot in range(-1, 9)] + [7 * MINUTE]:
                    rows[region, start, finished_at, start + lead_time] = rng.choice(
                        [*_LOADS, 105.0]
                    )
    return [(*key, prediction) for key, prediction in rows.items()]


def _generate_run_log(rng: random.Random) -> list[tuple]:
    starts = datetime_range(LAST_TICK - 9 * HOUR, LAST_TICK + SLOT) + [
        datetime(2024, 2, 29, 23, 7),
        datetime(2024, 3, 1),
    ]
    rows = {}
    for region in REGIONS[:4]:
        flags = [None, 7] + [0] * rng.choice([0, 3, 20]) + [-1] * 3
        for start in starts:
            for step in rng.choices([1, 1, 2, 3, 4], k=rng.choice([0, 3, 9])):
                finished_at = start + rng.choice(
                    [-5 * MINUTE, timedelta(0), MICROSECOND, SLOT, 7 * HOUR]
                )
                rows[step, region, start, finished_at] = (
                    rng.choice(flags),
                    rng.choice([None, "", "boom", "two\nlines"]),
                )
    return [(*key, *outcome) for key, outcome in rows.items()]


def _generate_model_archive(rng: random.Random) -> list[tuple]:
    valid_starts = [
        str(start)
        for start in datetime_range(LAST_TICK - 40 * HOUR, LAST_TICK, 3 * SLOT)
    ]
    start_strings = valid_starts + [
        "2024-03-10T09:45:00",
        "2024-03-10 09:45",
        "2024-03-10 09:45:00 ",
        "2024-02-30 00:00:00",
        "",
    ]
    return [
        (region, start, rng.randbytes(rng.choice([0, 5, 300])))
        for region, count in zip(REGIONS, [50, 20, 5, 2, 1])
        for start in rng.sample(start_strings, count)
    ]
