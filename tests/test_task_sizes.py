"""Tests that reports with high-cardinality grouping keys scale task count, not task size, as the input grows."""

import re

import pytest

from loadcast.functions.timegrid import SLOT
from loadcast.operators import skew
from loadcast.operators.alignment import gap_fill_join
from loadcast.reports import load, rolling
from loadcast.schemas import DEMAND, REGIONS, TEMPERATURE
from loadcast.session import task_count
from tests.helpers import make_df, collect_sorted
from tests.seasonal_data import TICK, demand_rows, temperature_rows


@pytest.fixture
def demand(spark, monkeypatch):
    """Return enough demand readings to require three more partitions than the default."""
    monkeypatch.setattr(skew, "PARTITION_ROWS", 2)
    return make_df(
        spark, demand_rows({"a": 100})[: 2 * (task_count(spark) + 3)], DEMAND.schema
    )


def assert_repartitioned_before_aggregation(report_df, capsys) -> None:
    report_df.explain()
    branches = capsys.readouterr().out.split("LocalTableScan")[:-1]
    first_nodes = [
        re.findall(r"(?:Aggregate|Exchange).*", branch)[-1] for branch in branches
    ]
    exchange_pattern = (
        rf"Exchange hashpartitioning\(.*, {task_count(report_df.sparkSession) + 3}\)"
    )
    assert first_nodes and all(re.match(exchange_pattern, node) for node in first_nodes)


def test_duration_curve_repartitions_before_aggregation(demand, capsys):
    assert_repartitioned_before_aggregation(load.duration_curve(demand), capsys)


def test_resample_repartitions_before_aggregation(demand, capsys):
    assert_repartitioned_before_aggregation(load.resample(demand), capsys)


def test_hot_group_is_split_across_partitions(demand, monkeypatch):
    expected = collect_sorted(load.resample(demand))
    monkeypatch.setattr(skew, "has_hot_group", lambda *_: True)
    assert (
        skew.repartition_for_aggregation(demand, 4, "region")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 4
    )
    assert collect_sorted(load.resample(demand)) == expected


def test_alignment_partition_count_scales_with_regions(spark, monkeypatch):
    monkeypatch.setattr(skew, "PARTITION_ROWS", 8)
    start_ts = TICK - 7 * SLOT
    region_names = [str(i) for i in range(task_count(spark) + 3)]
    regions_df = make_df(spark, [(name,) for name in region_names], REGIONS)
    loads = demand_rows(dict.fromkeys(region_names, 100), start_ts)
    weather_df = make_df(
        spark, temperature_rows(region_names, start_ts), TEMPERATURE.schema
    )
    aligned_df = gap_fill_join(
        regions_df, start_ts, TICK, make_df(spark, loads, DEMAND.schema), weather_df
    )
    assert aligned_df.rdd.getNumPartitions() == len(region_names)
    assert collect_sorted(aligned_df, "utc_ts", "region", "load_mw") == sorted(loads)


def test_rolling_24h_stats_repartitions_before_aggregation(demand, capsys):
    assert_repartitioned_before_aggregation(rolling.rolling_24h_stats(demand), capsys)
