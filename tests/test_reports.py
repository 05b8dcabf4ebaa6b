"""Tests comparing reports that cannot be expressed in plain SQL with brute-force reference results."""

import numpy as np
import pandas as pd
import pytest

from loadcast.functions.timegrid import DAY, HOUR, SLOT
from loadcast.plans import load, quality, weather
from loadcast.plans.catalog import sql_definition
from loadcast.reports.anomalies import detect_outliers
from loadcast.reports.rolling import rolling_24h_stats
from loadcast.reports.shapes import cluster_days
from loadcast.schemas import DEMAND
from loadcast.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    parse_ts,
    run_sql_definition,
    make_df,
    run_sql,
    to_pandas,
)


def read_non_null_loads(data_dir: str) -> pd.DataFrame:
    return run_sql(
        data_dir, "SELECT * FROM demand_real WHERE load_mw IS NOT NULL"
    ).to_pandas()


@pytest.mark.parametrize("max_window_rows", [0, 6])
def test_outliers_match_sql_when_groups_exceed_max_window_rows(
    spark, awkward_dir, max_window_rows
):
    actual = detect_outliers(
        read_table(spark, awkward_dir, "demand_real"), max_window_rows=max_window_rows
    )
    assert_same_rows(
        actual.toArrow(), run_sql(awkward_dir, sql_definition("load_outliers"))
    )


def test_rolling_stddev_is_numerically_stable_for_large_loads_after_spike(spark):
    loads = [1e15] + [1e9 + i % 2 for i in range(200)]
    demand_df = make_df(
        spark,
        [(parse_ts("2024-01-01") + i * SLOT, "a", mw) for i, mw in enumerate(loads)],
        DEMAND.schema,
    )
    stddevs = to_pandas(rolling_24h_stats(demand_df).where("max_mw < 1e15")).stddev_mw
    assert stddevs.tolist() == pytest.approx([np.std([0, 1] * 48, ddof=1)] * 105)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    loads = read_non_null_loads(data_dir).assign(
        month=lambda pdf: pdf.utc_ts.dt.to_period("M").dt.start_time.dt.date
    )
    groups = {key: group.load_mw for key, group in loads.groupby(["region", "month"])}
    groups |= {(None, month): group.load_mw for month, group in loads.groupby("month")}
    estimates = load.approx_load_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for region, month, size, *percentiles in estimates:
        values = groups[region, month]
        assert size == len(values) and percentiles == sorted(percentiles)
        for probability, estimate in zip(
            (0.05, 0.5, 0.95, 0.99), percentiles, strict=True
        ):
            assert (values < estimate).sum() <= (probability + 0.005) * size + 1
            assert (values <= estimate).sum() >= (probability - 0.005) * size - 1


def test_similar_regions(spark, data_dir):
    loads = read_non_null_loads(data_dir)
    profiles = loads.pivot_table("load_mw", loads.utc_ts.dt.hour, "region").dropna(
        axis=1
    )
    correlations = profiles.loc[:, profiles.max() - profiles.min() > 1e-6].corr()
    actual = to_pandas(load.similar_regions(spark, data_dir)).sort_values(
        "similarity_rank"
    )
    assert set(actual.region) == set(correlations)
    for region, group in actual.groupby("region"):
        expected_correlations = correlations[region].drop(region)
        assert (
            group.similarity_rank.tolist() == [1, 2, 3]
            and group.similar_region.is_unique
        )
        np.testing.assert_allclose(
            group.correlation, expected_correlations[group.similar_region], atol=1e-9
        )
        assert group.correlation.is_monotonic_decreasing
        assert (
            group.correlation.min() >= expected_correlations.nlargest(3).min() - 0.0005
        )


def reference_daily_shapes(data_dir: str) -> pd.DataFrame:
    loads = read_non_null_loads(data_dir)
    profiles = loads.pivot_table(
        "load_mw", ["region", loads.utc_ts.dt.date], loads.utc_ts.dt.hour.rename("hour")
    ).dropna()
    return profiles.div(profiles.abs().mean(axis=1), axis=0).dropna()


def test_daily_shapes_are_assigned_to_nearest_centroid(spark, data_dir, sample_dir):
    shapes = reference_daily_shapes(data_dir)
    actual = (
        to_pandas(load.load_shape_clusters(spark, data_dir))
        .set_index(["region", "utc_date"])
        .sort_index()
    )
    assert list(actual.index) == list(shapes.index) and set(actual.cluster_id) == set(
        range(6)
    )
    centroids = shapes.groupby(actual.cluster_id.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        actual.centre_distance,
        distances[np.arange(len(actual)), actual.cluster_id],
        atol=1e-9,
    )
    assert (distances.argmin(axis=1) == actual.cluster_id).mean() >= 0.97
    if data_dir == sample_dir:
        assert (
            np.square(actual.centre_distance).sum()
            <= np.square(shapes - shapes.mean()).to_numpy().sum() / 2
        )


@pytest.mark.parametrize("kinds", [1, 3, 6])
def test_rare_shapes_get_their_own_cluster(spark, kinds):
    peak_hours = [0] * 200 + list(range(kinds))
    rows = [
        (
            parse_ts("2024-01-01") + day * DAY + hour * HOUR,
            "a",
            2 ** (day % 5) * (1 + (hour == peak)),
        )
        for day, peak in enumerate(peak_hours)
        for hour in range(24)
    ]
    actual = to_pandas(cluster_days(make_df(spark, rows, DEMAND.schema)))
    assert (
        set(actual.cluster_id) == set(range(kinds))
        and actual.centre_distance.max() < 1e-9
    )


def test_robust_regression_minimizes_huber_loss(spark, data_dir):
    loads = read_non_null_loads(data_dir)
    hourly_loads = (
        loads.groupby(["region", loads.utc_ts.dt.floor("h").rename("hour_ts")])
        .load_mw.mean()
        .reset_index()
    )
    observations = hourly_loads.merge(
        run_sql_definition(data_dir, "hourly_temperatures")
    )
    fits = to_pandas(weather.robust_temperature_response(spark, data_dir)).set_index(
        "region"
    )
    assert set(fits.index) == set(observations.region)
    for region, group in observations.groupby("region"):
        fit = fits.loc[region]
        x = (group.temperature - 18).abs().round(6)
        delta = 0.1 * group.load_mw.abs().mean()
        residual = group.load_mw - fit.intercept - fit.slope * x
        loss = np.where(
            residual.abs() <= delta,
            residual**2 / 2,
            delta * (residual.abs() - delta / 2),
        )
        assert (fit.hour_count, fit.mean_cost) == (
            len(group),
            pytest.approx(loss.mean()),
        )
        influence = residual.clip(-delta, delta) / delta
        assert (influence.mean(), (influence * x).mean()) == pytest.approx(
            (0, 0), abs=1e-6
        )


def reference_segments(daily_means: pd.Series) -> list[tuple]:
    def compute_split_sse(split: int) -> float:
        return sum(
            np.square(segment - segment.mean()).sum()
            for segment in (daily_means.iloc[:split], daily_means.iloc[split:])
        )

    if len(daily_means) >= 6:
        split = min(range(3, len(daily_means) - 2), key=compute_split_sse)
        before = daily_means.iloc[:split]
        after = daily_means.iloc[split:]
        if abs(before.mean() - after.mean()) > 0.15 * daily_means.abs().mean():
            return reference_segments(before) + reference_segments(after)
    return [
        (
            daily_means.index[0],
            daily_means.index[-1],
            len(daily_means),
            pytest.approx(daily_means.mean()),
        )
    ]


def test_level_shifts(spark, data_dir):
    expected = []
    for region, group in run_sql_definition(data_dir, "slot_loads").groupby("region"):
        loads_by_day = group.groupby(group.utc_ts.dt.date).load_mw
        if len(daily_means := loads_by_day.mean()[loads_by_day.size() >= 48]):
            expected += [
                (region, *segment) for segment in reference_segments(daily_means)
            ]
    assert (
        sorted(map(tuple, quality.load_level_shifts(spark, data_dir).collect()))
        == expected
    )
