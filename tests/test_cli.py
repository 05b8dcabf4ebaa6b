"""End-to-end CLI tests, from text file ingestion to forecast export."""

import pyarrow.parquet as pq
import pytest

from loadcast.cli import main
from loadcast.functions.timegrid import DAY, SLOT
from loadcast.plans.catalog import named_queries
from loadcast.schemas import DEMAND
from tests.helpers import make_arrow_table
from tests.seasonal_data import TICK, demand_rows, temperature_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_install_stream_forecast_and_compact(tmp_path, capsys):
    store = str(tmp_path / "store")
    now = TICK - 2 * DAY
    install_args, stream_args = [], []
    for name, rows in {
        "demand": demand_rows({"61752": 1000}),
        "temperature": temperature_rows(["61752"]),
    }.items():
        (tmp_path / f"{name}.txt").write_text(
            "".join("\t".join(map(str, row)) + "\n" for row in rows)
        )
        (tmp_path / name).mkdir()
        install_args += [f"--{name}", str(tmp_path / f"{name}.txt")]
        stream_args += [f"--{name}", str(tmp_path / name)]
    feed_row = (now + 2 * SLOT, "61752", 1200, now + 2 * SLOT, 1)
    pq.write_table(
        make_arrow_table([feed_row], DEMAND.feed_schema),
        tmp_path / "demand" / "0.parquet",
    )

    main(["install", store, *install_args, "--now", f"{now}Z"])
    main(["stream", store, *stream_args, "--job", "upsert"])
    main(
        [
            "cycle",
            store,
            "--now",
            str(now + 2 * SLOT),
            "--region",
            "61752",
            "--trees",
            "4",
        ]
    )
    main(["catch-up", store, "--first", str(now + SLOT), "--last", str(now + 2 * SLOT)])
    main(["compact", store, "--expire-models"])
    assert f"{store}/forecasts/" in capsys.readouterr().out

    for table, rows in {
        "forecasts": 25,
        "demand_real": 28 * 96 + 2,
        "run_log": 6,
    }.items():
        main(["show", store, table, "--output", str(tmp_path / f"{table}.parquet")])
        assert len(pq.read_table(tmp_path / f"{table}.parquet")) == rows


def test_queries_are_listed_and_run(sample_dir, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_queries()
    )
    main(["query", "cycle_readiness", sample_dir])
    assert "announced_slots" in capsys.readouterr().out
