"""Read and validate history files: headerless, tab-separated text with fields in the order of the series schema.

Values are not unquoted or trimmed, empty fields become null, and lines may end in a carriage return. A byte-order
mark at the start of a file is skipped.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    element_at,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    url_decode,
    when,
)

from loadcast.functions.parsing import (
    parse_integer,
    parse_number,
    parse_region,
    parse_time,
)
from loadcast.operators.series import stack_series
from loadcast.schemas import ALL_SERIES, HISTORY_LINES, READING_KEY, Series
from loadcast.sources.folders import materialize

# The parser for each column, and the reject reason reported when parsing fails.
_PARSERS = {
    "utc_ts": parse_time,
    "region": parse_region,
    "load_mw": parse_number,
    "temperature": parse_number,
    "flag": parse_integer,
}
_REJECT_REASONS = {
    "utc_ts": "time",
    "region": "region",
    "load_mw": "value",
    "temperature": "value",
    "flag": "flag",
}
_MAX_FIELDS = max(len(series.schema) for series in ALL_SERIES)


def read_lines(spark: SparkSession, paths: Mapping[Series, str]) -> DataFrame:
    """Read raw lines from files, folders or glob patterns, numbered per series by file name and position."""
    file_name = col("_metadata.file_path").alias("file_name")
    text_dfs = {
        series: _text_rows(spark.read.text(path, lineSep="\n"), file_name)
        for series, path in paths.items()
    }
    return _with_line_numbers(stack_series(text_dfs), ["series"])


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List the `series` and `file_name` of each file in a folder with one subfolder per series. No file is opened."""
    return (
        spark.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        .select(*_series_and_file_name())
    )


def read_folder(
    spark: SparkSession, folder: str, files: Collection[tuple[str, str]]
) -> DataFrame:
    """Read raw lines from selected `list_folder` files. `line_id` is the 1-based line number within each file."""
    is_selected = concat_ws("/", *_series_and_file_name()).isin(
        ["/".join(file) for file in files]
    )
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).filter(
        is_selected
    )
    return _with_line_numbers(
        _text_rows(text_df, *_series_and_file_name()), ["series", "file_name"]
    )


def parse_lines(
    lines_df: DataFrame, selected_series: Sequence[Series] = ALL_SERIES
) -> DataFrame:
    """Parse the lines of `selected_series` into typed columns, setting `fault` on malformed or unknown-series lines.

    The result is materialized so the load and reject steps share one parsing pass and read only the columns they need.
    """
    is_unknown = ~col("series").isin([series.name for series in ALL_SERIES])
    parsed_df = lines_df.filter(is_unknown).select(
        *HISTORY_LINES.names, lit("series").alias("fault")
    )
    for series in selected_series:
        fields_df = lines_df.filter(col("series") == series.name).withColumn(
            "fields", _split_fields()
        )
        reason = _reject_reason(series, col("values")).alias("fault")
        series_df = fields_df.withColumn("values", _parse_fields(series)).select(
            *HISTORY_LINES.names, reason, "values.*"
        )
        parsed_df = parsed_df.unionByName(series_df, allowMissingColumns=True)
    return materialize(parsed_df, "parsed-lines")


def select_valid_readings(parsed_df: DataFrame, series: Series) -> DataFrame:
    """Select the valid readings of one series from `parse_lines` output, with their `file_name` and `line_id`."""
    return parsed_df.filter(
        (col("series") == series.name) & col("fault").isNull()
    ).select(*series.history_schema.names)


def deduplicate_valid_readings(parsed_df: DataFrame, series: Series) -> DataFrame:
    """Return the valid reading with the lowest `line_id` for each key, along with that `line_id`."""
    measures = [
        min_by(name, "line_id").alias(name)
        for name in series.schema.names
        if name not in READING_KEY
    ]
    return (
        select_valid_readings(parsed_df, series)
        .groupBy(*READING_KEY)
        .agg(*measures, F.min("line_id").alias("line_id"))
    )


def rejected_lines(
    parsed_df: DataFrame,
    loaded_dfs: Mapping[Series, DataFrame],
    by: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Return the parsed lines missing from `loaded_dfs`, with their `reason`. `by` identifies a line within a series.

    Malformed lines need no join. Duplicates are found by an anti join on the identifying columns alone, which avoids
    skew however often a reading key repeats. Their text is fetched afterwards.
    """
    join_keys = ["series", *by]
    is_valid = col("fault").isNull()
    loaded_ids = stack_series(
        {series: df.select(*by) for series, df in loaded_dfs.items()}
    )
    duplicate_ids = materialize(
        parsed_df.filter(is_valid)
        .select(*join_keys)
        .join(loaded_ids, join_keys, "left_anti"),
        "repeats",
    )
    duplicates_df = parsed_df.join(duplicate_ids, join_keys, "left_semi").withColumn(
        "fault", lit("duplicate")
    )
    rejected_df = parsed_df.filter(~is_valid).unionByName(duplicates_df)
    return rejected_df.select(*HISTORY_LINES.names, col("fault").alias("reason"))


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that a load would reject, with their reasons, without loading anything."""
    parsed_df = parse_lines(lines_df)
    return rejected_lines(
        parsed_df,
        {
            series: deduplicate_valid_readings(parsed_df, series)
            for series in ALL_SERIES
        },
    )


def _series_and_file_name() -> list[Column]:
    # Escape literal plus signs in the path, which `url_decode` would turn into spaces.
    path_parts = split(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))), "/"
    )
    return [
        element_at(path_parts, -2).alias("series"),
        element_at(path_parts, -1).alias("file_name"),
    ]


def _text_rows(text_df: DataFrame, *metadata_columns: Column) -> DataFrame:
    split_start = col("_metadata.file_block_start")
    read_order = monotonically_increasing_id()
    return text_df.select(
        *metadata_columns,
        split_start.alias("split_start"),
        "value",
        read_order.alias("read_order")
    )


def _with_line_numbers(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Number lines without sorting them. `read_order` is consecutive within a file split, so an offset is enough."""
    lines_df = materialize(df.withColumnRenamed("value", "line"), "lines")
    split_keys = ["series", "file_name", "split_start"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("read_order").alias("last_read")
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*partition_keys).orderBy("file_name", "split_start")
    )
    offsets_df = materialize(
        splits_df.select(
            *split_keys, (running_total - col("last_read")).alias("offset")
        ),
        "split-offsets",
    )
    numbered_df = lines_df.join(offsets_df, split_keys).withColumn(
        "line_id", col("read_order") + col("offset")
    )
    return numbered_df.select(*HISTORY_LINES.names)


def _split_fields() -> Column:
    return split(regexp_replace("line", r"\r\z", ""), "\t", _MAX_FIELDS + 1)


def _parse_fields(series: Series) -> Column:
    """Parse the `fields` array into a typed struct. Empty or unparseable fields become null."""
    columns = enumerate(series.schema.names)
    return struct(
        *[
            _PARSERS[name](get("fields", position)).alias(name)
            for position, name in columns
        ]
    )


def _reject_reason(series: Series, values: Column) -> Column:
    """Return the first reject reason for a line's `fields` and parsed `values`, or null if the line is valid."""
    reason = when(size("fields") != len(series.schema), "fields")
    for position, column in enumerate(series.schema):
        is_invalid = values[column.name].isNull()
        if column.nullable:
            is_invalid &= get("fields", position) != ""
        reason = reason.when(is_invalid, _REJECT_REASONS[column.name])
    return reason
