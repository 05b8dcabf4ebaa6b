"""The data model: the two kinds of reading, and the columns of every table. Required fields are not nullable."""

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from loadcast.functions.timegrid import HOUR, SLOT

TIME = TimestampNTZType()
TEXT = StringType()
REAL = DoubleType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()


def required_fields(data_type: DataType, *names: str) -> list[StructField]:
    """Build non-nullable fields of the given type."""
    return [StructField(name, data_type, nullable=False) for name in names]


def nullable_fields(data_type: DataType, *names: str) -> list[StructField]:
    """Build nullable fields of the given type."""
    return [StructField(name, data_type) for name in names]


def required_field_names(schema: StructType) -> list[str]:
    """Return the names of the non-nullable fields."""
    return [column.name for column in schema if not column.nullable]


READING_KEY = ("utc_ts", "region")
READING_KEY_FIELDS = required_fields(TIME, "utc_ts") + required_fields(TEXT, "region")

# When several writes share a key, the latest by these columns is kept.
WRITE_ORDER = ("received_at", "write_id")
WRITE_ORDER_FIELDS = nullable_fields(TIME, "received_at") + nullable_fields(
    LONG, "write_id"
)


@dataclass(frozen=True)
class Series:
    """A time series definition: its value column, sampling interval and lead over the current time."""

    name: str
    value: str
    cadence: timedelta
    lead: timedelta
    schema: StructType = field(compare=False, repr=False)

    @property
    def history_schema(self) -> StructType:
        """The reading schema plus the source file name and line number."""
        return StructType(
            self.schema.fields
            + nullable_fields(TEXT, "file_name")
            + nullable_fields(LONG, "line_id")
        )

    @property
    def live_schema(self) -> StructType:
        """The reading schema plus the write-order columns, which are null for bulk-loaded readings."""
        return StructType(self.schema.fields + WRITE_ORDER_FIELDS)

    @property
    def feed_schema(self) -> StructType:
        """The schema of incoming writes, in which every field is nullable."""
        return self.live_schema.toNullable()


DEMAND = Series(
    name="demand",
    value="load_mw",
    cadence=SLOT,
    lead=timedelta(0),
    schema=StructType(READING_KEY_FIELDS + nullable_fields(REAL, "load_mw")),
)
TEMPERATURE = Series(
    name="temperature",
    value="temperature",
    cadence=HOUR,
    lead=6 * HOUR,
    schema=StructType(
        READING_KEY_FIELDS
        + nullable_fields(REAL, "temperature")
        + required_fields(INT, "flag")
    ),
)
ALL_SERIES = (DEMAND, TEMPERATURE)

# Model features, in order. Lags are in 15-minute slots; the shortest equals the six-hour forecast horizon.
LAGS = (24, 25, 26, 27, 28, 31, 36, 40, 48, 72, 96)
LAG_COLUMNS = {f"lag{slots}": slots for slots in LAGS}
CALENDAR_COLUMNS = (
    "hourofday",
    "dayinweek",
    "monofyear",
    "weekend",
    "businesstime",
    "ismorning",
)
FOURIER_COLUMNS = (
    "wkfreqcos1",
    "wkfreqsin1",
    "wdfreqcos1",
    "wdfreqsin1",
    "wkfreqcos2",
    "wkfreqsin2",
    "wdfreqcos2",
    "wdfreqsin2",
)
PREDICTORS = (
    "temperature",
    *LAG_COLUMNS,
    *CALENDAR_COLUMNS,
    "lineartrend",
    *FOURIER_COLUMNS,
)

FEATURES = StructType(
    READING_KEY_FIELDS
    + nullable_fields(REAL, "load_mw", "temperature", *LAG_COLUMNS)
    + nullable_fields(ByteType(), *CALENDAR_COLUMNS)
    + nullable_fields(REAL, "lineartrend", *FOURIER_COLUMNS)
)
FIT_FIELDS = (
    nullable_fields(LONG, "train_rows")
    + nullable_fields(
        REAL,
        "mean_load_mw",
        "mean_temperature",
        "baseline_rmse",
        "train_rmse",
        "holdout_mae",
    )
    + nullable_fields(ArrayType(TEXT), "predictor_names")
    + required_fields(BinaryType(), "model_blob")
)
MODELS = StructType(
    required_fields(TEXT, "region")
    + required_fields(TIME, "start_ts", "trend_origin")
    + FIT_FIELDS
)
MODEL_REVIEWS = StructType(
    required_fields(TEXT, "region")
    + required_fields(TIME, "start_ts")
    + nullable_fields(TIME, "model_start_ts")
    + required_fields(LONG, "reviewed_slots")
    + nullable_fields(REAL, "recent_mae_mw", "expected_mae_mw")
    + required_fields(TEXT, "verdict")
)
FORECASTS = StructType(
    required_fields(TEXT, "region")
    + required_fields(TIME, "utc_ts")
    + nullable_fields(REAL, "load_mw")
    + required_fields(TIME, "start_ts", "run_ts")
)
FORECAST_RUNS = StructType(
    required_fields(TEXT, "region")
    + required_fields(TIME, "start_ts", "run_ts", "utc_ts")
    + nullable_fields(REAL, "load_pred")
)

# When a slot has several predictions, the latest by these columns is published.
RUN_ORDER = ("run_ts", "start_ts")

# Run log codes for the steps of a forecast cycle and their statuses.
FEATURE_STEP, TRAINING_STEP, SCORING_STEP = STEPS = (1, 2, 3)
SUCCESS, FAILURE = 0, -1

RUN_LOG = StructType(
    required_fields(LONG, "step")
    + required_fields(TEXT, "region")
    + required_fields(TIME, "utc_ts", "run_ts")
    + nullable_fields(INT, "success_flag")
    + nullable_fields(TEXT, "error_message")
)
REGIONS = StructType(required_fields(TEXT, "region"))
HISTORY_LINES = StructType(
    required_fields(LONG, "line_id")
    + required_fields(TEXT, "series", "file_name", "line")
)
REJECTED_LINES = StructType(HISTORY_LINES.fields + required_fields(TEXT, "reason"))
LOADED_FILES = StructType(
    required_fields(TEXT, "series", "file_name")
    + required_fields(
        LONG, "line_count", "loaded_lines", "malformed_lines", "duplicate_lines"
    )
    + nullable_fields(LONG, "first_rejected_line")
    + required_fields(LONG, "region_count")
    + nullable_fields(TIME, "first_ts", "last_ts")
)
REJECTED_WRITES = StructType(
    required_fields(TEXT, "series")
    + WRITE_ORDER_FIELDS
    + nullable_fields(TIME, "utc_ts")
    + nullable_fields(TEXT, "region")
    + nullable_fields(REAL, "reading")
    + nullable_fields(INT, "flag")
    + required_fields(TEXT, "reason")
)
MODEL_ARCHIVE = StructType(
    required_fields(TEXT, "region", "start_time")
    + required_fields(BinaryType(), "model_blob")
)
REGION_LOOKUP = StructType(
    required_fields(LONG, "region")
    + nullable_fields(TEXT, "region_name")
    + nullable_fields(REAL, "latitude", "longitude")
)
STEP_LOOKUP = StructType(
    required_fields(LONG, "step") + required_fields(TEXT, "step_name")
)
