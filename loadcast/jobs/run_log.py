"""Logging of the per-region outcome of each cycle step."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring, when

from loadcast.functions.timegrid import timestamp_ntz_literal
from loadcast.models.regional import format_error
from loadcast.schemas import FAILURE, SUCCESS
from loadcast.sources.store import TableStore
from loadcast.window import ForecastWindow

MAX_MESSAGE_LENGTH = 1000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


@contextmanager
def logged_step(
    store: TableStore, step: int, window: ForecastWindow, regions: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that logs one `error_message` per region, where null means success.

    The function returns the regions that succeeded. If the `with` block raises, the failure is logged for all
    `regions` and the exception is re-raised.
    """

    def log_outcomes(outcomes: DataFrame) -> DataFrame:
        entries = outcomes.select(
            lit(step).cast("long").alias("step"),
            "region",
            timestamp_ntz_literal(window.score_start).alias("utc_ts"),
            timestamp_ntz_literal(utc_now()).alias("run_ts"),
            when(col("error_message").isNull(), SUCCESS)
            .otherwise(FAILURE)
            .alias("success_flag"),
            coalesce(substring("error_message", 1, MAX_MESSAGE_LENGTH), lit("")).alias(
                "error_message"
            ),
        )
        # A separate shuffle lets Spark coalesce this small output into a few files.
        logged = store.run_log.upsert(entries.repartition(*store.run_log.key))
        return logged.filter(col("success_flag") == SUCCESS).select("region")

    try:
        yield log_outcomes
    except Exception as error:
        log_outcomes(regions.withColumn("error_message", lit(format_error(error))))
        raise
