"""Tests that streaming results match batch results regardless of delivery order, crashes and restarts."""

import random
from collections.abc import Mapping

import pyarrow.parquet as pq
import pytest

from loadcast.functions.timegrid import DAY, MINUTE, SECOND, datetime_to_period_index
from loadcast.reports.accuracy import published_forecasts
from loadcast.schemas import ALL_SERIES, DEMAND, TEMPERATURE, Series
from loadcast.sources.tables import read_table
from loadcast.streaming.views import (
    AlignedReadings,
    ForecastMisses,
    HourlyLoad,
    ReportingSessions,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import make_arrow_table, make_df, collect_sorted, to_pandas
from tests.seasonal_data import TICK

MicroBatch = Mapping[Series, list[tuple]]


def write_batch_files(folder, batch: MicroBatch, batch_id: int) -> dict[Series, str]:
    for series, rows in batch.items():
        (folder / series.name).mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, series.feed_schema),
            folder / series.name / f"{batch_id}.parquet",
        )
    return {series: str(folder / series.name) for series in batch}


def build_out_of_order_batches() -> list[MicroBatch]:
    """Split the edge-case feeds into three overlapping micro-batches, out of order by arrival time and write ID."""
    feeds = {
        series: generate_edge_case_tables(seed=1)[f"{series.name}_feed"]
        for series in ALL_SERIES
    }
    return [
        {series: rows[batch_id::3] + rows[:20] for series, rows in feeds.items()}
        for batch_id in range(3)
    ]


def add_ingestion_metadata(
    rows: list[tuple], received_at, first_id: int = 0
) -> list[tuple]:
    return [
        (*row, received_at, write_id) for write_id, row in enumerate(rows, first_id)
    ]


@pytest.mark.parametrize("kind", [HourlyLoad, AlignedReadings, ReportingSessions])
def test_micro_batch_skips_unaffected_day_partitions(spark, tmp_path, kind):
    view = kind(spark, str(tmp_path))
    unaffected_day = TICK - 9 * DAY
    year_ago = TICK - 365 * DAY

    def process_batch(writes: list[tuple], batch_id: int) -> None:
        feeds = {DEMAND: writes, TEMPERATURE: []}
        view.update(
            {
                series: make_df(spark, rows, series.feed_schema)
                for series, rows in feeds.items()
            },
            batch_id,
        )

    process_batch(
        [
            (time, "a", 1, time, write_id)
            for write_id, time in enumerate([year_ago, unaffected_day, TICK])
        ],
        0,
    )

    # Temporarily corrupt the unaffected day's files so that the batch fails if it reads any of them.
    backups = {
        file: file.read_bytes()
        for file in tmp_path.glob(
            f"**/*={datetime_to_period_index(unaffected_day, DAY)}/*.parquet"
        )
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    process_batch([(year_ago, "a", 7, TICK + MINUTE, 3), (TICK, "a", 1, TICK, 2)], 1)
    for file, content in backups.items():
        file.write_bytes(content)

    column, expected = {
        HourlyLoad: ("max_mw", [7, 1, 1]),
        AlignedReadings: ("load_mw", [7, 1, 1]),
        ReportingSessions: ("write_count", [1, 1, 2]),
    }[kind]
    assert (
        backups and [row[column] for row in sorted(view.read().collect())] == expected
    )


def test_late_write_merges_two_sessions(spark, tmp_path):
    view = ReportingSessions(spark, str(tmp_path))
    arrivals = [
        [TICK, TICK + 25 * MINUTE],
        [TICK + SECOND],
        [TICK - SECOND, TICK + SECOND],
    ]
    expected = [
        [(TICK, TICK, 1, None), (TICK + 25 * MINUTE, TICK + 25 * MINUTE, 1, 1500)],
        [(TICK, TICK + 25 * MINUTE, 3, None)],
        [(TICK - SECOND, TICK + 25 * MINUTE, 4, None)],
    ]
    for batch_id, (times, sessions) in enumerate(zip(arrivals, expected)):
        writes = [(None, "a", None, time, (time - TICK) // SECOND) for time in times]
        view.update({DEMAND: make_df(spark, writes, DEMAND.feed_schema)}, batch_id)
        assert collect_sorted(view.read().drop("region")) == sessions


def test_correction_retracts_alert_and_stale_write_is_ignored(spark, tmp_path):
    forecasts_df = make_df(
        spark,
        [(TICK, "a", 100)],
        "utc_ts timestamp_ntz, region string, forecast_mw double",
    )
    view = ForecastMisses(spark, str(tmp_path), forecasts_df)
    for load, write_id, expected_alerts in [
        (50, 2, [(50,)]),
        (101, 3, []),
        (10, 1, []),
        (200, 4, [(-100,)]),
    ]:
        view.update(
            {
                DEMAND: make_df(
                    spark, [(TICK, "a", load, TICK, write_id)], DEMAND.feed_schema
                )
            },
            write_id,
        )
        assert collect_sorted(view.read(), "error_mw") == expected_alerts
