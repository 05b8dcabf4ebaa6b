"""Helpers for building small test tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcast.plans.catalog import sql_definition
from loadcast.sources.tables import TABLE_SCHEMAS

parse_ts = datetime.fromisoformat


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        make_arrow_table(rows, struct_type), struct_type.toNullable()
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write Parquet tables and return their directory. Rows follow `TABLE_SCHEMAS`; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pd.DataFrame:
    """Run one of the package's SQL definitions and return the result as a pandas DataFrame."""
    return run_sql(data_dir, sql_definition(name)).to_pandas()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles may differ by `tolerance`."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    approx_cols = [
        field.name
        for field in actual.schema
        if field.type == pa.float64() or pa.types.is_list(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in approx_cols
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if name in approx_cols:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-12,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col.diff(expected_col)[:500]}"
