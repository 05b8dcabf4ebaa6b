"""Table definitions for a forecasting service."""

import zlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadcast import schemas
from loadcast.schemas import ALL_SERIES, READING_KEY, WRITE_ORDER
from loadcast.session import run_concurrently
from loadcast.sources.keyed_table import GroupedTable, KeyedTable, RetentionPolicy


class TableStore:
    """A registry of all tables under `root` on shared storage. Constructing a store performs no I/O."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, KeyedTable] = {}
        declare = self._declare
        write_key = ["series", "write_id"]
        cycle_key = ["region", "start_ts"]

        self.history = {
            s: declare(f"{s.name}_history", s.history_schema, READING_KEY)
            for s in ALL_SERIES
        }
        self.live = {
            s: declare(
                f"{s.name}_real", s.live_schema, READING_KEY, WRITE_ORDER, "utc_ts"
            )
            for s in ALL_SERIES
        }
        self.rejected_lines = declare(
            "rejected_lines", schemas.REJECTED_LINES, ["series", "file_name", "line_id"]
        )
        self.loaded_files = declare(
            "loaded_files", schemas.LOADED_FILES, ["series", "file_name"]
        )
        self.rejected_writes = declare(
            "rejected_writes", schemas.REJECTED_WRITES, write_key, ["received_at"]
        )

        self.regions = declare("regions", schemas.REGIONS, ["region"])
        self.region_lookup = declare("region_lookup", schemas.REGION_LOOKUP, ["region"])
        self.step_lookup = declare("step_lookup", schemas.STEP_LOOKUP, ["step"])

        self.features = self._declare_features("features", schemas.FEATURES)
        self.models = declare("models", schemas.MODELS, cycle_key, time="start_ts")
        self.model_reviews = declare(
            "model_reviews", schemas.MODEL_REVIEWS, cycle_key, time="start_ts"
        )
        self.forecasts = declare(
            "forecasts", schemas.FORECASTS, READING_KEY, time="utc_ts"
        )
        self.run_log = declare(
            "run_log",
            schemas.RUN_LOG,
            ["step", "utc_ts", "region", "run_ts"],
            time="utc_ts",
        )

    def features_like(self, df: DataFrame) -> KeyedTable:
        """Return the feature table matching the columns of `df`. Each column set, ignoring order, has its own table."""
        if set(df.columns) == set(schemas.FEATURES.names):
            return self.features
        name = f"features_{zlib.crc32(repr(sorted(df.dtypes)).encode()):08x}"
        return self.tables.get(name) or self._declare_features(name, df.schema)

    def tidy(self, retention: RetentionPolicy = RetentionPolicy()) -> None:
        """Run compaction and cleanup on every table; see `KeyedTable.tidy`."""
        run_concurrently(
            self.spark,
            *[partial(table.tidy, retention) for table in self.tables.values()],
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _declare(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        time: str | None = None,
    ) -> KeyedTable:
        self.tables[name] = KeyedTable(
            self.spark, f"{self.root}/{name}", schema, key, precedence, time
        )
        return self.tables[name]

    def _declare_features(self, name: str, schema: StructType) -> KeyedTable:
        path = f"{self.root}/{name}"
        lag_columns = [column for column in schema.names if column.startswith("lag")]
        high_cardinality_columns = ["utc_ts", "load_mw", *lag_columns]
        self.tables[name] = GroupedTable(
            self.spark,
            path,
            schema,
            ["region"],
            time="utc_ts",
            varied=high_cardinality_columns,
        )
        return self.tables[name]
