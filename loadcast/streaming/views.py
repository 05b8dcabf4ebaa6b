"""Materialized views over the feeds, updated incrementally per micro-batch. Each view has its own directory.

A correction must retract the value it replaces, even a minimum, which a running aggregate cannot do. The views
therefore store the readings and recompute only the hours, slots or sessions affected by a batch. State is
partitioned by day, and a batch reads only the affected partitions, regardless of how long the stream has run.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lag, lit
from pyspark.sql.types import StructField, StructType

from loadcast.functions.timegrid import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    floor_time,
    period_index,
)
from loadcast.operators.alignment import hourly_temperature, with_hour
from loadcast.operators.series import time_range
from loadcast.operators.writes import last_writes, valid_writes
from loadcast.schemas import (
    BOOLEAN,
    DEMAND,
    INT,
    LONG,
    READING_KEY,
    READING_KEY_FIELDS,
    REAL,
    TEMPERATURE,
    TEXT,
    TIME,
    WRITE_ORDER,
    WRITE_ORDER_FIELDS,
    Series,
    nullable_fields,
    required_fields,
)
from loadcast.session import run_concurrently
from loadcast.sources.keyed_table import KeyedTable, RetentionPolicy
from loadcast.streaming.feeds import Batch, StreamJob


class LiveView(ABC):
    """Base class for a streaming materialized view, with its checkpoint and `tables` stored under `root`.

    The `retention` policy is applied to the tables after each batch.
    """

    retention = RetentionPolicy()

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.tables: dict[str, KeyedTable] = {}
        self.job = StreamJob(self._handle, f"{root}/checkpoint")

    @abstractmethod
    def update(self, batch: Batch, batch_id: int) -> None:
        """Apply one micro-batch of writes to the view."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last processed batch."""

    def _handle(self, batch: Batch, batch_id: int) -> None:
        self.update(batch, batch_id)
        for table in self.tables.values():
            table.tidy(self.retention)

    def _table(
        self,
        name: str,
        fields: list[StructField],
        key_cols: Sequence[str],
        ordering_cols: Sequence[str] = (),
        by_day_of: str | None = None,
    ) -> KeyedTable:
        path = f"{self.root}/{name}"
        schema = StructType(fields)
        self.tables[name] = KeyedTable(
            self.spark,
            path,
            schema,
            key_cols,
            ordering_cols,
            by_day_of,
            by_day_of is not None,
        )
        return self.tables[name]


class HourlyView(LiveView):
    """Base class for views whose rows for each region and hour depend only on that region-hour's readings."""

    def __init__(self, spark: SparkSession, root: str, *feeds: Series) -> None:
        super().__init__(spark, root)
        self._readings = {
            series: self._table(
                series.name,
                series.live_schema.fields,
                READING_KEY,
                WRITE_ORDER,
                by_day_of="utc_ts",
            )
            for series in feeds
        }

    def _readings_of_touched_hours(self, batch: Batch) -> list[DataFrame]:
        """Upsert the batch and return, per feed, all current readings in the affected region-hours."""
        upserts = [
            partial(table.upsert, valid_writes(batch[s], s))
            for s, table in self._readings.items()
        ]
        upserted_keys = reduce(
            DataFrame.union,
            [df.select(*READING_KEY) for df in run_concurrently(self.spark, *upserts)],
        )
        affected_hours = with_hour(upserted_keys).select("region", "hour").distinct()
        days = _collect_distinct_days(upserted_keys, "utc_ts")
        return [
            table.read(
                lambda df: with_hour(df).join(
                    affected_hours, ["region", "hour"], "left_semi"
                ),
                days,
            )
            for table in self._readings.values()
        ]


class HourlyLoad(HourlyView):
    """Count, mean, min and max of the current load readings per region and hour."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, DEMAND)
        fields = (
            required_fields(TEXT, "region")
            + required_fields(TIME, "hour_ts")
            + required_fields(LONG, "reading_count", "value_count")
            + nullable_fields(REAL, "mean_mw", "min_mw", "max_mw")
        )
        self._hours = self._table("hours", fields, ["region", "hour_ts"])

    def update(self, batch: Batch, batch_id: int) -> None:
        (demand,) = self._readings_of_touched_hours(batch)
        hourly_groups = demand.groupBy(
            "region", floor_time("utc_ts", HOUR).alias("hour_ts")
        )
        self._hours.upsert(
            hourly_groups.agg(
                count("*").alias("reading_count"),
                count("load_mw").alias("value_count"),
                avg("load_mw").alias("mean_mw"),
                F.min("load_mw").alias("min_mw"),
                F.max("load_mw").alias("max_mw"),
            )
        )

    def read(self) -> DataFrame:
        return self._hours.read()


class AlignedReadings(HourlyView):
    """Load readings joined to their hour's earliest temperature reading. Either side may arrive or change first."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, DEMAND, TEMPERATURE)
        weather_fields = (
            nullable_fields(TIME, "temperature_ts")
            + nullable_fields(REAL, "temperature")
            + nullable_fields(INT, "flag")
        )
        self._pairs = self._table(
            "pairs", DEMAND.schema.fields + weather_fields, READING_KEY
        )

    def update(self, batch: Batch, batch_id: int) -> None:
        demand, temperature = self._readings_of_touched_hours(batch)
        self._pairs.upsert(
            with_hour(demand).join(
                hourly_temperature(temperature), ["region", "hour"], "left"
            )
        )

    def read(self) -> DataFrame:
        return self._pairs.read().select(
            "region", "utc_ts", "load_mw", "temperature_ts", "temperature", "flag"
        )


class ForecastMisses(LiveView):
    """Slots where the error of the published `forecast_mw`, relative to the latest load, exceeds a threshold."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        forecasts: DataFrame,
        max_relative_error: float = 0.05,
    ) -> None:
        super().__init__(spark, root)
        fields = (
            READING_KEY_FIELDS
            + nullable_fields(REAL, "forecast_mw", "load_mw")
            + WRITE_ORDER_FIELDS
        )
        self._alerts = self._table(
            "alerts",
            fields + required_fields(BOOLEAN, "is_raised"),
            READING_KEY,
            WRITE_ORDER,
        )
        self._forecasts = forecasts.select(*READING_KEY, "forecast_mw").dropna()
        self._allowed_share = max_relative_error

    def update(self, batch: Batch, batch_id: int) -> None:
        # Upsert writes within tolerance too: they clear an existing alert and prevent an older write from raising one.
        exceeds_tolerance = F.abs(
            col("forecast_mw") - col("load_mw")
        ) > self._allowed_share * F.abs("load_mw")
        joined = last_writes(batch[DEMAND], DEMAND).join(
            self._forecasts, list(READING_KEY)
        )
        self._alerts.upsert(
            joined.withColumn("is_raised", coalesce(exceeds_tolerance, lit(False)))
        )

    def read(self) -> DataFrame:
        active_alerts = (
            self._alerts.read()
            .filter("is_raised")
            .withColumnRenamed("load_mw", "actual_mw")
        )
        error_mw = (col("forecast_mw") - col("actual_mw")).alias("error_mw")
        return active_alerts.select(
            "region", "utc_ts", "forecast_mw", "actual_mw", error_mw, "write_id"
        )


class ReportingSessions(LiveView):
    """Session windows per region, in which consecutive writes arrived less than `gap` apart."""

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = 25 * MINUTE
    ) -> None:
        super().__init__(spark, root)
        self._gap = gap
        region_fields = required_fields(TEXT, "region")
        bound_fields = required_fields(TIME, "first_received_at", "last_received_at")
        seen_fields = (
            region_fields + WRITE_ORDER_FIELDS + required_fields(LONG, "batch_id")
        )
        session_fields = (
            region_fields
            + bound_fields
            + required_fields(LONG, "write_count")
            + required_fields(BOOLEAN, "is_absorbed")
        )
        self._seen = self._table(
            "seen_writes",
            seen_fields,
            ["write_id", "batch_id"],
            by_day_of="received_at",
        )
        self._sessions = self._table(
            "sessions",
            session_fields,
            ["region", "first_received_at"],
            by_day_of="last_received_at",
        )

    def update(self, batch: Batch, batch_id: int) -> None:
        # Each batch writes the sessions table exactly once, so its version shows whether this batch was already applied.
        if self._sessions.version() > batch_id:
            return
        incoming_writes = (
            batch[DEMAND].select("region", *WRITE_ORDER).dropna().distinct()
        )

        # A redelivered write keeps its original arrival time, so deduplication only needs this batch's day partitions.
        seen_keys = self._seen.keys(
            days=_collect_distinct_days(batch[DEMAND], "received_at")
        ).filter(col("batch_id") < batch_id)
        unseen_writes = incoming_writes.join(seen_keys, "write_id", "left_anti")
        new_writes = self._seen.upsert(
            unseen_writes.withColumn("batch_id", lit(batch_id))
        )

        # Writes in the same gap-sized bucket always share a session, so pre-aggregate to one row per region and bucket.
        partial_sessions = new_writes.groupBy(
            "region", period_index("received_at", self._gap)
        ).agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            count("*").alias("write_count"),
        )

        # A session's end time never decreases, so a range scan with no upper bound finds its latest version.
        min_received_at = time_range(new_writes, "received_at")[0] or datetime.max
        candidate_sessions = self._sessions.read_between(
            max(min_received_at, datetime.min + self._gap) - self._gap, datetime.max
        )
        self._sessions.upsert(
            self._merge(
                candidate_sessions.filter(~col("is_absorbed")), partial_sessions
            )
        )

    def read(self) -> DataFrame:
        previous_end = lag("last_received_at").over(
            Window.partitionBy("region").orderBy("first_received_at")
        )
        gap_seconds = elapsed(previous_end, "first_received_at", SECOND).alias(
            "silence_before_s"
        )
        sessions = self._sessions.read().filter(~col("is_absorbed"))
        return sessions.select(
            "region",
            "first_received_at",
            "last_received_at",
            "write_count",
            gap_seconds,
        )

    def _merge(
        self, stored_sessions: DataFrame, partial_sessions: DataFrame
    ) -> DataFrame:
        """Return new and extended sessions, plus tombstones for stored sessions merged into an earlier one."""
        columns = ["region", "first_received_at", "last_received_at", "write_count"]
        intervals = stored_sessions.select(*columns, lit(False).alias("is_new")).union(
            partial_sessions.select(*columns, lit(True))
        )
        region_window = Window.partitionBy("region").orderBy(
            "first_received_at", "is_new"
        )
        max_previous_end = F.max("last_received_at").over(
            region_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy("region", "session_no")
        return (
            intervals.withColumn(
                "is_absorbed",
                (
                    col("first_received_at") < max_previous_end + lit(self._gap)
                ).eqNullSafe(True),
            )
            .withColumn("session_no", count_if(~col("is_absorbed")).over(region_window))
            .withColumns(
                {
                    "last_received_at": F.max("last_received_at").over(session_window),
                    "write_count": F.sum("write_count").over(session_window),
                    "has_changed": F.max("is_new").over(session_window),
                }
            )
            .filter(col("has_changed") & ~(col("is_absorbed") & col("is_new")))
        )


def _collect_distinct_days(df: DataFrame, time_col: str) -> set[int]:
    return {
        day for (day,) in df.select(period_index(time_col, DAY)).distinct().collect()
    }
