"""Enrich rows with columns from the lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def cast_region_key(region_lookup: DataFrame) -> DataFrame:
    """Cast the lookup's numeric join key to string to match the readings.

    Casting the lookup rather than the readings prevents keys with a leading zero or space from matching.
    """
    return region_lookup.withColumn("region", col("region").cast("string"))


def join_region_details(
    df: DataFrame, region_lookup: DataFrame, *detail_cols: str
) -> DataFrame:
    """Left-join lookup columns to `df`, null for unmatched regions. Spark broadcasts the lookup if it is small."""
    return df.join(
        cast_region_key(region_lookup).select("region", *detail_cols), "region", "left"
    )
