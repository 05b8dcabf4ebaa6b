"""Tests for history file ingestion and for time-shifting, profile lookup and perturbation of historical readings."""

import numpy as np
import pytest

from loadcast.functions.timegrid import DAY, SLOT, datetime_range
from loadcast.jobs import history_folder
from loadcast.jobs.install import bootstrap_history, install_files
from loadcast.operators.series import calendar_profile_join, perturb_values
from loadcast.plans.loading import perturb_readings_scenario
from loadcast.schemas import DEMAND, TEMPERATURE
from loadcast.sources.history_files import read_lines
from tests.helpers import parse_ts, make_df, collect_sorted, session_settings, to_pandas

NOW = parse_ts("2024-01-30 12:37")

# Synthetic test data, including deliberately malformed lines.
DEMAND_FILES = {
    "a.txt": "time\tregion\tload\r\n2015-01-01 00:00:00.000\t7\t1500.5\r\n2015-01-01 00:15:00\t7\t\r\n\r\n",
    "b.txt": "2015-01-01 00:00:00\t7\t9\n2015-01-01 00:00:00\t07\t1\r2\n2015-01-01 00:00:00\t 7\t-4e1",
}
TEMPERATURE_FILES = {
    "c.txt": "2015-01-01 00:00:00\t8\t3.5\t1\n2015-01-01 01:00:00\t8\t3.5\t\n"
}


def write_history_files(path, files) -> str:
    path.mkdir()
    for name, text in files.items():
        (path / name).write_bytes(text.encode())
    return str(path)


def test_install_from_text_files_is_idempotent(spark, tmp_path):
    files = {
        DEMAND: write_history_files(tmp_path / "d", DEMAND_FILES),
        TEMPERATURE: write_history_files(tmp_path / "t", TEMPERATURE_FILES),
    }
    for _ in range(2):
        store = install_files(spark, files, str(tmp_path / "store"), NOW)
        assert collect_sorted(store.live[DEMAND].read(), *DEMAND.schema.names) == [
            (parse_ts("2024-01-30 12:15"), " 7", -40),
            (parse_ts("2024-01-30 12:15"), "7", 1500.5),
            (parse_ts("2024-01-30 12:30"), "7", None),
        ]
        weather = collect_sorted(
            store.live[TEMPERATURE].read(), *TEMPERATURE.schema.names
        )
        assert weather == [(parse_ts("2024-01-30 18:00"), "8", 3.5, 1)]
        rejects = collect_sorted(
            store.rejected_lines.read(), "file_name", "line_id", "reason"
        )
        assert [(name[-5:], line_id, reason) for name, line_id, reason in rejects] == [
            ("a.txt", 1, "time"),
            ("a.txt", 4, "fields"),
            ("b.txt", 5, "duplicate"),
            ("b.txt", 6, "value"),
            ("c.txt", 2, "flag"),
        ]
        assert collect_sorted(store.regions.read()) == [(" 7",), ("7",)]
        assert [
            table.version()
            for table in (store.features, store.models, store.forecasts, store.run_log)
        ] == [1] * 4
        assert (
            store.region_lookup.read().count(),
            store.step_lookup.read().count(),
        ) == (11, 3)


def test_read_lines_preserves_order_across_file_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(600)]
    folder = write_history_files(
        tmp_path / "d",
        {"a.txt": "\n".join(lines[:400]), "b.txt": "\n".join(lines[400:])},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert collect_sorted(
            read_lines(spark, {DEMAND: folder}), "line_id", "line"
        ) == list(enumerate(lines, start=1))


def test_ingest_folder_appends_exactly_once_after_failure(
    spark, store, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in box"
    midnight = parse_ts("2015-01-01")
    input_dir.mkdir()
    write_history_files(input_dir / "demand", {**DEMAND_FILES, "é 50%.txt": "\n"})
    write_history_files(input_dir / "temperature", TEMPERATURE_FILES)
    store.history[DEMAND].load(
        make_df(spark, [(midnight + SLOT, "7", 5)], DEMAND.schema)
    )

    def raise_storage_error(*_):
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(history_folder, "_ledger", raise_storage_error)
        history_folder.ingest_folder(store, str(input_dir))
    (input_dir / "demand" / "0 + late.txt").write_text("2015-01-01 00:00:00\t7\t1\n")
    for _ in range(2):
        history_folder.ingest_folder(store, str(input_dir))

    assert store.loaded_files.version() == 1 and collect_sorted(
        store.loaded_files.read().drop("last_ts")
    ) == [
        ("demand", "0 + late.txt", 1, 0, 0, 1, 1, 0, None),
        ("demand", "a.txt", 4, 1, 2, 1, 1, 1, midnight),
        ("demand", "b.txt", 3, 1, 1, 1, 1, 1, midnight),
        ("demand", "é 50%.txt", 1, 0, 1, 0, 1, 0, None),
        ("temperature", "c.txt", 2, 1, 1, 0, 2, 1, midnight),
    ]
    assert collect_sorted(store.history[DEMAND].read(), "region", "load_mw") == [
        (" 7", -40),
        ("7", 5),
        ("7", 1500.5),
    ]
    quarantined = collect_sorted(
        store.rejected_lines.read().where("file_name = 'b.txt'"), "line_id", "reason"
    )
    assert quarantined == [(1, "duplicate"), (2, "value")]


def test_bootstrap_shifts_all_regions_by_same_offset(spark, store):
    live_rows = [
        (parse_ts("2024-01-30 12:30"), "a", 1),
        (parse_ts("2024-01-30 12:30"), "b", 2),
    ]
    store.live[DEMAND].load(make_df(spark, live_rows, DEMAND.schema))
    history_df = make_df(
        spark,
        [
            (parse_ts("2015-12-31 23:45"), "a", None),
            (parse_ts("2015-12-31 23:15"), "b", 4),
        ],
        DEMAND.schema,
    )
    for _ in range(2):
        bootstrap_history(store, {DEMAND: history_df}, NOW)
        assert collect_sorted(store.live[DEMAND].read(), *DEMAND.schema.names) == [
            (parse_ts("2024-01-30 12:00"), "b", 4),
            (parse_ts("2024-01-30 12:30"), "a", None),
            (parse_ts("2024-01-30 12:30"), "b", 2),
        ]


@pytest.mark.parametrize(
    ("target", "day_offset", "source"),
    [
        ("2023-06-10", 1, "2020-06-11"),
        ("2023-12-31", 1, "2020-01-01"),
        ("2023-02-28", 1, "2020-03-01"),
        ("2024-02-28", 1, "2020-02-29"),
        ("2024-02-29", 1, "2020-02-29"),
        ("2023-06-10", 0, "2020-06-10"),
    ],
)
def test_calendar_profile_join_maps_target_to_source_day(
    spark, target, day_offset, source
):
    profile_df = make_df(
        spark,
        [
            (day, "a", 1)
            for day in datetime_range(
                parse_ts("2019-01-01"), parse_ts("2020-12-31"), DAY
            )
        ],
        DEMAND.schema,
    )
    joined_df = calendar_profile_join(
        profile_df, SLOT, parse_ts(target), parse_ts(target) + SLOT, day_offset
    )
    assert collect_sorted(joined_df, "utc_ts", "source_ts") == [
        (parse_ts(target), parse_ts(source))
    ]


def test_scenario_noise_is_bounded_uniform_and_deterministic_per_key(spark, sample_dir):
    scenario_df = perturb_readings_scenario(spark, sample_dir)
    pdf = to_pandas(scenario_df)
    assert pdf.scenario_reading.isna().equals(pdf.reading.isna())
    non_null = pdf.dropna(subset="reading")
    bounds = np.sort(np.outer(non_null.reading, [0.9499, 1.0599]))
    assert non_null.scenario_reading.between(
        bounds[:, 0] - 0.05, bounds[:, 1] + 0.05
    ).all()

    large_readings = non_null[non_null.reading.abs() >= 100]
    quartile_bins = np.digitize(
        large_readings.scenario_reading / large_readings.reading,
        [0.9774, 1.0049, 1.0324],
    )
    assert np.bincount(quartile_bins) / len(large_readings) == pytest.approx(
        [0.25] * 4, abs=0.02
    )

    key_cols = ["series", "region", "utc_ts"]
    recomputed_df = (
        scenario_df.sample(0.1, seed=1)
        .repartition(5)
        .withColumn("again", perturb_values("reading", key_cols, 42))
    )
    assert recomputed_df.where("again <> scenario_reading").isEmpty()
    assert collect_sorted(
        perturb_readings_scenario(spark, sample_dir, seed=43)
    ) != collect_sorted(scenario_df)
