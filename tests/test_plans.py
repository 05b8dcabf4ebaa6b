"""Tests for the physical plan properties that determine whether jobs scale to large datasets."""

import re

import pytest

from loadcast.models.forest import ForestSettings
from loadcast.models.regional import train_forests
from loadcast.operators.features import feature_engineering
from loadcast.plans import load, loading, monitoring, quality, weather
from loadcast.plans.catalog import named_queries
from loadcast.plans.inputs import load_current_inputs
from loadcast.schemas import DEMAND
from loadcast.sources.folders import CHECKPOINT_SETTING, materialize
from loadcast.sources.history_files import read_lines

REPORT_MODULES = {module.__name__ for module in (load, monitoring, quality, weather)}
REPORTS = {
    name: query
    for name, query in named_queries().items()
    if query.__module__ in REPORT_MODULES
}


def physical_plan(df, capsys, mode: str = "simple") -> str:
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, sample_dir, capsys, name
):
    plan = physical_plan(REPORTS[name](spark, sample_dir), capsys)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython", plan
    )


def test_no_shuffle_or_extra_sort_between_alignment_and_training(
    spark, sample_dir, capsys
):
    inputs = load_current_inputs(spark, sample_dir)
    plan = physical_plan(
        train_forests(feature_engineering(inputs), inputs.window, ForestSettings()),
        capsys,
    )
    after_alignment = plan[: plan.index("Union")]
    assert "Exchange" not in after_alignment and after_alignment.count("Sort ") == 1


def test_alignment_aggregates_by_hour_instead_of_slot(spark, sample_dir, capsys):
    plan = physical_plan(
        feature_engineering(load_current_inputs(spark, sample_dir)), capsys
    )
    assert set(re.findall(r"Aggregate\(keys=\[region#\d+, (\w+)#", plan)) == {"hour"}


def test_alignment_filters_on_grid_loads_without_timestamp_subtraction(
    spark, sample_dir, capsys
):
    plan = physical_plan(
        feature_engineering(load_current_inputs(spark, sample_dir)), capsys, "formatted"
    )
    filters = re.findall(r"Condition : .*utc_ts.*", plan)
    assert filters and not any(
        re.search(r"utc_ts#\d+ - ", condition) for condition in filters
    )


def test_time_window_filter_is_pushed_down_to_both_scans(spark, sample_dir, capsys):
    plan = physical_plan(
        feature_engineering(load_current_inputs(spark, sample_dir)), capsys, "formatted"
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(utc_ts.*LessThanOrEqual\(utc_ts",
                plan,
            )
        )
        == 2
    )
    assert "flag" not in plan


def test_raw_lines_are_numbered_and_rejected_without_a_shuffle(
    spark, sample_dir, tmp_path, capsys
):
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    for lines_df in (
        read_lines(spark, {DEMAND: str(tmp_path)}),
        loading.history_line_rejects(spark, sample_dir),
    ):
        assert not re.search("hashpartitioning|regexp", physical_plan(lines_df, capsys))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
