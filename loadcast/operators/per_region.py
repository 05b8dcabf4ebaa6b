"""Apply a NumPy function to each region's rows, for model fits and recurrences that SQL cannot express."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from loadcast.schemas import REGIONS

Columns = Mapping[str, Any]


def apply_per_region(
    df: DataFrame,
    order_col: str,
    func: Callable[[dict[str, np.ndarray]], Columns | None],
    output_fields: list[StructField],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to each group of `region` and `extra_keys`, returning its output with `region` as the first column.

    `func` receives the group's columns, sorted by `order_col` and converted with `to_numpy`. It returns an array or a
    scalar per field, or None to skip the group. NaN values and missing fields become null.

    Each group is loaded into memory in full, so `df` must already be reduced to slots, hours or days.
    """
    schema = StructType(REGIONS.fields + output_fields).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sorted_table = table.drop_columns("region").sort_by(order_col)
        result = func(
            {name: to_numpy(sorted_table[name]) for name in sorted_table.column_names}
        )
        if result is None:
            return arrow_schema.empty_table()
        values = [
            {"region": key[0].as_py(), **result}.get(name)
            for name in arrow_schema.names
        ]
        num_rows = max(
            (len(value) for value in values if isinstance(value, np.ndarray)), default=1
        )
        columns = [
            value if isinstance(value, np.ndarray) else [value] * num_rows
            for value in values
        ]
        arrays = [
            pa.array(column, dtype, from_pandas=True)
            for column, dtype in zip(columns, arrow_schema.types)
        ]
        return pa.table(arrays, schema=arrow_schema)

    return df.groupBy("region", *extra_keys).applyInArrow(apply_to_group, schema)


def to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to NumPy. Numeric nulls become NaN, and equal-length lists become a 2D array."""
    if pa.types.is_list(column.type):
        return pc.list_flatten(column).to_numpy().reshape(len(column), -1)
    return column.to_numpy()
