"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    asin,
    cos,
    lit,
    nanvl,
    radians,
    shiftrightunsigned,
    sin,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

EARTH_RADIUS_KM = 6371.0
_DOUBLE_PRECISION_BITS = 53


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that missing measurements have a single representation."""
    return nanvl(value, lit(None).cast("double"))


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) determined only by `seed` and `key_cols`, so task retries reproduce it."""
    bits = shiftrightunsigned(
        xxhash64(lit(seed), *key_cols), 64 - _DOUBLE_PRECISION_BITS
    )
    return bits / float(2**_DOUBLE_PRECISION_BITS)


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    return sqrt(array_sum(zip_with(left, right, lambda x, y: (x - y) * (x - y))))


def to_unit_sphere(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert coordinates in degrees to a 3D unit vector. Chord length is monotonic in great-circle distance."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return array(cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad))


def great_circle_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometres."""
    return 2 * EARTH_RADIUS_KM * asin(when(chord > 2, 1.0).otherwise(chord / 2))
