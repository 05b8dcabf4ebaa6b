"""Tests for the forecast window, alignment, imputation and features against hand-computed values."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import coalesce

from loadcast.functions.timegrid import (
    DAY,
    HOUR,
    SLOT,
    floor_time,
    is_on_grid,
    datetime_range,
    ceil_period_index,
    period_start,
)
from loadcast.operators.alignment import (
    CycleInputs,
    align_on_grid,
    horizon_grid,
    time_spine,
)
from loadcast.operators.features import (
    feature_engineering,
    seasonal_impute,
    with_series_means,
)
from loadcast.schemas import DEMAND, FEATURES, REGIONS, TEMPERATURE
from loadcast.window import ForecastWindow, forecast_window
from tests.helpers import parse_ts, make_df, collect_sorted
from tests.seasonal_data import TICK, demand_rows, temperature_rows


def friday_at(time_of_day: str):
    return parse_ts(f"2024-01-05 {time_of_day}")


def make_cycle_inputs(spark, demand, temperature, window) -> CycleInputs:
    regions = make_df(spark, {(region,) for _, region, _ in demand}, REGIONS)
    tables = make_df(spark, demand, DEMAND.schema), make_df(
        spark, temperature, TEMPERATURE.schema
    )
    return CycleInputs(*tables, regions, window)


def make_inputs_with_gaps(spark, more_demand=(), more_temperature=()) -> CycleInputs:
    loads = {
        "00:30": 10,
        "00:45": 11,
        "01:00": 12,
        "01:07": 99,
        "01:15": None,
        "01:45": 15,
        "02:00": 16,
        "02:15": 17,
    }
    demand = [
        (friday_at(time_of_day), "a", load)
        for time_of_day, load in [*loads.items(), *more_demand]
    ]
    temperature_readings = [
        ("00:00", 50),
        ("01:00", 60),
        ("03:00", 80),
        *more_temperature,
    ]
    temperature = [
        (friday_at(time_of_day), "a", value, 0)
        for time_of_day, value in temperature_readings
    ]
    return make_cycle_inputs(
        spark,
        demand,
        temperature,
        ForecastWindow(friday_at("00:30"), friday_at("02:15"), friday_at("03:00")),
    )


def test_timestamp_flooring_ignores_session_time_zone(spark):
    times = [
        "1969-12-31 23:59:59.999999",
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00.000001",
    ]
    df = make_df(spark, [(parse_ts(time),) for time in times], "t timestamp_ntz")
    assert collect_sorted(
        df.select(
            floor_time("t"), period_start(ceil_period_index("t")), is_on_grid("t")
        )
    ) == [
        (parse_ts("1969-12-31 23:45"), parse_ts("1970-01-01 00:00"), False),
        (parse_ts("2024-03-10 02:30"), parse_ts("2024-03-10 02:30"), True),
        (parse_ts("2024-03-10 02:30"), parse_ts("2024-03-10 02:45"), False),
    ]


def test_window_on_leap_day(spark):
    window = forecast_window(parse_ts("2024-02-29 10:44:59"))
    assert window == ForecastWindow(
        parse_ts("2023-02-28 10:30"),
        parse_ts("2024-02-29 10:30"),
        parse_ts("2024-02-29 16:30"),
    )
    regions = make_df(spark, [("a",)], REGIONS)
    assert time_spine(regions, window.start, window.score_end).count() == 35_161
    horizon = datetime_range(parse_ts("2024-02-29 10:45"), window.score_end)
    assert collect_sorted(horizon_grid(regions, window), "utc_ts") == [
        (slot,) for slot in horizon
    ]


def test_time_spine_supports_long_and_empty_ranges(spark):
    regions = make_df(spark, [("a",)], REGIONS)
    assert (
        time_spine(regions, TICK - 1000 * DAY, TICK).select("utc_ts").distinct().count()
        == 96_001
    )
    assert time_spine(regions, friday_at("00:01"), friday_at("00:14")).isEmpty()


def test_rejects_horizon_longer_than_shortest_lag():
    with pytest.raises(ValueError, match="shortest lag"):
        forecast_window(TICK, horizon=6 * HOUR + SLOT)


def test_alignment_requires_both_demand_and_temperature(spark):
    grid = with_series_means(align_on_grid(make_inputs_with_gaps(spark)))
    populated_slots = grid.filter(coalesce("load_mw", "temperature").isNotNull())
    assert grid.count() == 11
    assert collect_sorted(populated_slots, "utc_ts", "load_mw", "temperature") == [
        (friday_at("01:00"), 12, 60),
        (friday_at("01:15"), None, 60),
        (friday_at("01:45"), 15, 60),
        (friday_at("03:00"), None, 80),
    ]
    assert set(collect_sorted(grid, "mean_load_mw", "mean_temperature", "fault")) == {
        (13.5, 65, None)
    }


@pytest.mark.parametrize(
    "start", [datetime(1969, 12, 31, 23, 30), datetime(2024, 3, 10, 2)]
)
def test_alignment_drops_off_grid_loads(spark, start):
    window = ForecastWindow(start, start + 3 * SLOT, start + 4 * SLOT)
    epsilon = datetime.resolution
    times = [start, start + SLOT - epsilon, start + SLOT + epsilon, start + 2 * SLOT]
    inputs = make_cycle_inputs(
        spark,
        [(time, "a", load) for load, time in enumerate(times)],
        [(start, "a", 1, 0)],
        window,
    )
    grid = collect_sorted(
        align_on_grid(inputs, keep_unmatched=True), "utc_ts", "load_mw"
    )
    assert [load for _, load in grid] == [0, None, 3, None, None]


def test_unmatched_values_can_be_kept(spark):
    grid = align_on_grid(
        make_inputs_with_gaps(spark, more_temperature=[("01:30", 70)]),
        keep_unmatched=True,
    )
    _, loads, temperatures, faults = zip(
        *collect_sorted(grid, "utc_ts", "load_mw", "temperature", "fault")
    )
    assert loads == (10, 11, 12, None, None, 15, 16, 17, None, None, None)
    assert temperatures == (None, None, 60, 60, 60, 60, None, None, None, None, 80)
    assert not any(faults)


def test_duplicate_keys_set_fault_for_entire_region(spark):
    duplicate_temperature_grid = align_on_grid(
        make_inputs_with_gaps(spark, more_temperature=[("01:30", 70)])
    )
    duplicate_demand_grid = align_on_grid(
        make_inputs_with_gaps(spark, more_demand=[("01:45", 1)])
    )
    assert set(collect_sorted(duplicate_temperature_grid, "fault")) == {
        ("Several temperature rows in the hour of 2024-01-05 01:00:00",)
    }
    assert set(collect_sorted(duplicate_demand_grid, "fault")) == {
        ("Several demand rows at 2024-01-05 01:45:00",)
    }


def test_imputed_values_do_not_propagate(spark):
    rows = [
        ("a", TICK + i * SLOT, None if i in (5, 100, 196) else i, None)
        for i in range(289)
    ]
    grid = make_df(
        spark,
        rows,
        "region string, utc_ts timestamp_ntz, load_mw double, temperature double",
    )
    imputed = collect_sorted(
        seasonal_impute(with_series_means(grid)),
        "utc_ts",
        "load_mw",
        "load_source",
        "temperature_source",
    )
    mean = pytest.approx(41315 / 286)
    assert [imputed[i][1:] for i in (4, 5, 100, 196)] == [
        (4, "observed", "missing"),
        (mean, "mean", "missing"),
        (4, "previous_day", "missing"),
        (mean, "mean", "missing"),
    ]


def test_feature_schema_and_values(spark):
    start = friday_at("00:00")
    window = ForecastWindow(start, start + 100 * SLOT, start + 124 * SLOT)
    demand = [(start + i * SLOT, "a", i) for i in range(101)]
    features = feature_engineering(
        make_cycle_inputs(
            spark, demand, temperature_rows("a", start, window.score_end), window
        )
    )
    assert features.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FEATURES
    ]

    rows = features.orderBy("utc_ts").collect()
    features_by_slot = {
        i: (
            row.dayinweek,
            row.weekend,
            row.businesstime,
            row.ismorning,
            row.lag24,
            row.lag96,
            row.lineartrend * 365.25,
        )
        for i, row in enumerate(rows)
    }
    assert features_by_slot[0] == (6, 0, 0, 0, None, None, 0)
    assert features_by_slot[24] == (6, 0, 0, 1, 0, None, 1)
    assert features_by_slot[32] == (6, 0, 1, 1, 8, None, 1)
    assert features_by_slot[75] == (6, 0, 1, 0, 51, None, pytest.approx(3))
    assert features_by_slot[76] == (6, 0, 0, 0, 52, None, pytest.approx(3))
    assert features_by_slot[96] == (7, 1, 0, 0, 72, 0, 4)
    assert rows[96][-8:] == pytest.approx(
        (0.997634, 0.068755, 0, 0, 0.990545, 0.137185, 0, 0), abs=1e-6
    )


def test_features_do_not_leak_from_other_regions_or_future_load(spark):
    window = forecast_window(TICK, lookback=3 * DAY)
    baseline_inputs = make_cycle_inputs(
        spark, demand_rows({"a": 100})[::2], temperature_rows("a"), window
    )
    extra_demand = demand_rows({" a": 5, "A": 7}) + demand_rows(
        {"a": 9999}, TICK + SLOT, TICK + DAY
    )
    extra_inputs = make_cycle_inputs(
        spark, extra_demand, temperature_rows(["a", " a", "A"]), window
    )
    combined_features = feature_engineering(
        replace(extra_inputs, demand=extra_inputs.demand.union(baseline_inputs.demand))
    )
    assert collect_sorted(combined_features.filter("region = 'a'")) == collect_sorted(
        feature_engineering(baseline_inputs)
    )
