"""Command-line interface. See `python -m loadcast --help`."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from loadcast.functions.timegrid import DAY, HOUR, MINUTE
from loadcast.jobs.cycle import catch_up, run_cycle
from loadcast.jobs.history_folder import ingest_folder
from loadcast.jobs.install import install_files
from loadcast.jobs.run_log import utc_now
from loadcast.jobs.upkeep import expire_models
from loadcast.models.forest import ForestSettings
from loadcast.operators.features import FeatureSet
from loadcast.plans.catalog import named_queries
from loadcast.schemas import ALL_SERIES, Series
from loadcast.session import build_session
from loadcast.sources.keyed_table import RetentionPolicy
from loadcast.sources.store import TableStore
from loadcast.streaming.feeds import start_stream
from loadcast.streaming.retraining import retrain_on_drift
from loadcast.streaming.service import rolling_forecast, stream_upsert

FORECASTING_STREAMS = {
    "forecast": rolling_forecast,
    "retrain-on-drift": retrain_on_drift,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.run(options)


def _run_install(options: Namespace) -> None:
    """Create a store from tab-separated history files, shifted to end at the present."""
    install_files(
        build_session(), _get_series_paths(options), options.store, options.now
    )


def _run_ingest(options: Namespace) -> None:
    """Append the new files of a folder to the stored histories, and record each in the ledger."""
    ingest_folder(_open_store(options), options.folder)


def _run_cycle(options: Namespace) -> None:
    """Build features, train models, and publish forecasts for the next six hours."""
    run_cycle(
        _open_store(options),
        options.now,
        options.region,
        _build_forest_settings(options),
        _build_feature_set(options),
    )


def _run_catch_up(options: Namespace) -> None:
    """Backfill the incomplete cycles in a time range."""
    catch_up(
        _open_store(options),
        options.first,
        options.last,
        _build_forest_settings(options),
        _build_feature_set(options),
    )


def _run_stream(options: Namespace) -> None:
    """Stream write records from Parquet files arriving in the two input folders."""
    store = _open_store(options)
    trigger_interval = options.every_minutes and options.every_minutes * MINUTE
    retention = RetentionPolicy(
        max_change_sets=options.max_change_sets, grace=options.grace
    )
    if options.job in FORECASTING_STREAMS:
        job = FORECASTING_STREAMS[options.job](
            store, settings=_build_forest_settings(options), retention=retention
        )
    else:
        job = stream_upsert(store, retention)
    start_stream(
        store.spark,
        _get_series_paths(options),
        job,
        trigger_interval,
        options.files_per_batch,
    ).awaitTermination()


def _run_compact(options: Namespace) -> None:
    """Compact each table's changes into a snapshot, and print the obsolete folders."""
    store = _open_store(options)
    if options.expire_models:
        expire_models(store)
    for table in store.tables.values():
        table.compact()
        for folder in table.obsolete_folders():
            print(folder)


def _show_table(options: Namespace) -> None:
    """Print or export a table of a store."""
    tables = _open_store(options).tables
    if options.table not in tables:
        raise SystemExit(f"No such table. Choose from: {', '.join(tables)}")
    _write_or_show(tables[options.table].read(), options.output)


def _run_query(options: Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    _write_or_show(
        named_queries()[options.name](build_session(), options.data_dir), options.output
    )


def _list_queries(_: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="loadcast",
        description="Forecast regional electricity load. Times are UTC.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    store, paths, now, time_range, forest, features, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    store.add_argument("store", help="the store's folder on shared storage")
    for series in ALL_SERIES:
        paths.add_argument(
            f"--{series.name}", required=True, help=f"where the {series.name} files are"
        )
    now.add_argument(
        "--now", type=_parse_utc_time, default=utc_now(), help="default: the clock"
    )
    time_range.add_argument("--first", type=_parse_utc_time, required=True)
    time_range.add_argument(
        "--last", type=_parse_utc_time, default=utc_now(), help="default: the clock"
    )
    forest.add_argument("--trees", type=int, default=ForestSettings.trees)
    forest.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    features.add_argument(
        "--lags",
        type=int,
        nargs="+",
        default=FeatureSet.lags,
        help="in quarter hours, from 24",
    )
    features.add_argument(
        "--harmonics", type=int, nargs="+", default=FeatureSet.harmonics
    )
    features.add_argument(
        "--trend-step-hours", type=float, default=FeatureSet.trend_step / HOUR
    )
    features.add_argument(
        "--add",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "SQL"),
        help="a predictor",
    )
    features.add_argument(
        "--lookback-days", type=float, help="default: one calendar year"
    )
    features.add_argument(
        "--keep-unmatched",
        action="store_true",
        help="keep load without weather, and the reverse",
    )
    output.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of printing the first",
    )

    add_command("install", _run_install, store, paths, now)

    ingest = add_command("ingest", _run_ingest, store)
    ingest.add_argument("folder", help="holds the subfolders demand and temperature")

    cycle = add_command("cycle", _run_cycle, store, now, forest, features)
    cycle.add_argument(
        "--region", action="append", help="only this region; may be repeated"
    )

    add_command("catch-up", _run_catch_up, store, time_range, forest, features)

    stream = add_command("stream", _run_stream, store, paths, forest)
    stream.add_argument(
        "--job", choices=["upsert", *FORECASTING_STREAMS], default="forecast"
    )
    stream.add_argument(
        "--every-minutes", type=float, help="keep running; default: stop when caught up"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="default: all that have arrived"
    )
    stream.add_argument(
        "--max-change-sets",
        type=int,
        default=RetentionPolicy.max_change_sets,
        help="merge beyond so many",
    )
    stream.add_argument(
        "--grace",
        type=int,
        default=RetentionPolicy.grace,
        help="merges that replaced folders outlive",
    )

    compact = add_command("compact", _run_compact, store)
    compact.add_argument(
        "--expire-models",
        action="store_true",
        help="also thin the registry; no cycle may be running",
    )

    show = add_command("show", _show_table, store, output)
    show.add_argument("table")

    query = add_command("query", _run_query, output)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir")

    add_command("list", _list_queries)
    return parser


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _open_store(options: Namespace) -> TableStore:
    return TableStore(build_session(), options.store)


def _build_forest_settings(options: Namespace) -> ForestSettings:
    return ForestSettings(trees=options.trees, max_depth=options.max_depth)


def _build_feature_set(options: Namespace) -> FeatureSet:
    return FeatureSet(
        lags=options.lags,
        harmonics=options.harmonics,
        trend_step=options.trend_step_hours * HOUR,
        added=dict(options.add),
        lookback=options.lookback_days * DAY if options.lookback_days else None,
        keep_unmatched=options.keep_unmatched,
    )


def _get_series_paths(options: Namespace) -> dict[Series, str]:
    return {series: getattr(options, series.name) for series in ALL_SERIES}


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
