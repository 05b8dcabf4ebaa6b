"""First-time setup: bootstrap the live tables from history files."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.timegrid import floor_datetime, timestamp_ntz_literal
from loadcast.operators.series import distinct_regions, rebase_series
from loadcast.operators.writes import as_writes
from loadcast.schemas import ALL_SERIES, DEMAND, Series
from loadcast.session import run_concurrently
from loadcast.sources.history_files import (
    deduplicate_valid_readings,
    parse_lines,
    read_lines,
    rejected_lines,
)
from loadcast.sources.lookups import lookup_tables
from loadcast.sources.store import TableStore


def load_histories(
    store: TableStore, lines: DataFrame, wanted: Sequence[Series] = ALL_SERIES
) -> None:
    """Upsert the valid `lines` of the `wanted` series into their history tables, and quarantine rejected lines."""
    parsed = parse_lines(lines, wanted)
    upserts = [
        partial(
            store.history[series].upsert, deduplicate_valid_readings(parsed, series)
        )
        for series in wanted
    ]
    loaded = dict(zip(wanted, run_concurrently(store.spark, *upserts)))
    store.rejected_lines.upsert(rejected_lines(parsed, loaded))


def bootstrap_history(
    store: TableStore, histories: Mapping[Series, DataFrame], now: datetime
) -> None:
    """Rebase each history to end where its live series would at `now`, and upsert it into the live table.

    Rows are treated as writes received at `now`: they overwrite older writes and are superseded by later ones.
    """

    def rebase_and_upsert(series: Series) -> None:
        rebased = rebase_series(
            histories[series], floor_datetime(now + series.lead, series.cadence)
        )
        store.live[series].upsert(as_writes(rebased, timestamp_ntz_literal(now)))

    run_concurrently(
        store.spark, *[partial(rebase_and_upsert, series) for series in histories]
    )


def install(store: TableStore, lines: DataFrame, now: datetime) -> None:
    """Create the service's tables, load both histories, rebase them to `now` and register the regions to forecast."""
    regions, steps = lookup_tables(store.spark)
    run_concurrently(
        store.spark,
        partial(load_histories, store, lines),
        partial(store.region_lookup.create, regions.coalesce(1)),
        partial(store.step_lookup.create, steps.coalesce(1)),
        *[
            table.create
            for table in (store.features, store.models, store.forecasts, store.run_log)
        ],
    )
    histories = {series: table.read() for series, table in store.history.items()}
    run_concurrently(
        store.spark,
        partial(bootstrap_history, store, histories, now),
        partial(store.regions.upsert, distinct_regions(histories[DEMAND])),
    )


def install_files(
    spark: SparkSession, paths: Mapping[Series, str], store_root: str, now: datetime
) -> TableStore:
    """Run `install` on the tab-separated files given for each series, and return the store."""
    store = TableStore(spark, store_root)
    install(store, read_lines(spark, paths), now)
    return store
