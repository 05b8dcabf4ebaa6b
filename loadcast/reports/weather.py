"""Temperature imputation and regression of load on temperature."""

from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from loadcast.functions.numeric import great_circle_km, to_unit_sphere
from loadcast.functions.timegrid import (
    HOUR,
    SECOND,
    elapsed,
    period_index,
    ceil_period_index,
    period_start,
)
from loadcast.operators.alignment import hourly_temperature, with_hour
from loadcast.operators.neighbours import nearest_neighbours
from loadcast.operators.per_region import Columns, apply_per_region
from loadcast.operators.sequences import asof_join, with_next_within
from loadcast.operators.series import distinct_regions, non_null_loads
from loadcast.schemas import LONG, REAL, nullable_fields
from loadcast.sources.folders import materialize

# Load is attributed to heating below this temperature, and to cooling at or above it.
BALANCE_POINT_TEMPERATURE = 18

_HUBER_DELTA_FRACTION = 0.1
_MAX_HUBER_ITERATIONS = 500


def non_null_temperatures(temperature: DataFrame) -> DataFrame:
    """Return the rows with a non-null temperature."""
    return temperature.filter(col("temperature").isNotNull())


def join_latest_temperature(
    demand: DataFrame, temperature: DataFrame, max_age: timedelta = 3 * HOUR
) -> DataFrame:
    """Left as-of join each demand row to its region's latest non-null temperature no older than `max_age`."""
    readings = non_null_temperatures(temperature).select(
        "region", "utc_ts", "temperature"
    )
    loads = demand.select("region", "utc_ts", "load_mw")
    return asof_join(loads, readings, ["region"], "utc_ts", max_age).select(
        *loads.columns, col("state.utc_ts").alias("temperature_ts"), "state.temperature"
    )


def interpolate(temperature: DataFrame, max_gap: timedelta = 6 * HOUR) -> DataFrame:
    """Linearly interpolate temperature onto the 15-minute grid between readings at most `max_gap` apart."""
    readings = non_null_temperatures(temperature).select(
        "region", "utc_ts", "temperature"
    )
    last_slot = coalesce(ceil_period_index("next.utc_ts") - 1, period_index("utc_ts"))
    slots = (
        with_next_within(readings, ["region"], "utc_ts", max_gap)
        .withColumns(
            {"first_slot": ceil_period_index("utc_ts"), "last_slot": last_slot}
        )
        .filter(col("first_slot") <= col("last_slot"))
        .withColumn("slot", explode(sequence("first_slot", "last_slot")))
        .withColumn("slot_ts", period_start("slot"))
    )
    is_interpolated = col("slot_ts") != col("utc_ts")
    fraction = elapsed("utc_ts", "slot_ts", SECOND) / elapsed(
        "utc_ts", "next.utc_ts", SECOND
    )
    increment = when(
        is_interpolated, fraction * (col("next.temperature") - col("temperature"))
    ).otherwise(0.0)
    return slots.select(
        "region",
        col("slot_ts").alias("utc_ts"),
        (col("temperature") + increment).alias("temperature"),
        is_interpolated.alias("is_interpolated"),
    )


def impute_temperature_from_nearest(
    demand: DataFrame,
    temperature: DataFrame,
    region_lookup: DataFrame,
    num_donors: int = 3,
) -> DataFrame:
    """Impute temperature for each hour that has load but no temperature.

    Of the region's `num_donors` nearest donor regions, the closest with a reading for that hour is used.
    """
    readings = non_null_temperatures(temperature)
    missing_hours = materialize(
        with_hour(
            readings.unionByName(
                demand.select("region", "utc_ts"), allowMissingColumns=True
            )
        )
        .groupBy("region", "hour")
        .agg(count("temperature").alias("own_values"))
        .filter(col("own_values") == 0),
        "hours-without-temperature",
    )
    stations = _nearest_stations(
        region_lookup,
        distinct_regions(missing_hours),
        distinct_regions(readings),
        num_donors,
    )
    donor_temperatures = hourly_temperature(readings).withColumnRenamed(
        "region", "donor_region"
    )
    candidate = when(
        col("temperature").isNotNull(),
        struct("rank", "donor_region", "distance_km", "temperature"),
    )
    return (
        missing_hours.join(stations, "region", "left")
        .join(donor_temperatures, ["donor_region", "hour"], "left")
        .groupBy("region", period_start("hour", HOUR).alias("hour_ts"))
        .agg(F.min(candidate).alias("best"))
        .select(
            "region",
            "hour_ts",
            "best.donor_region",
            "best.distance_km",
            "best.temperature",
        )
    )


def fit_temperature_sensitivity(demand: DataFrame, temperature: DataFrame) -> DataFrame:
    """Fit a least-squares regression of hourly load on temperature per region and regime (`heating` or `cooling`)."""
    regime = when(col("temperature") < BALANCE_POINT_TEMPERATURE, "heating").otherwise(
        "cooling"
    )
    window = Window.partitionBy("region", "regime")
    slope = try_divide(
        covar_pop("load", "temperature").over(window),
        var_pop("temperature").over(window),
    )
    intercept = avg("load").over(window) - slope * avg("temperature").over(window)

    # Compute residuals per row: deriving the RMSE from the variances would lose precision when the fit is close.
    residual = col("load") - col("intercept") - col("slope") * col("temperature")
    return (
        _hourly_observations(demand, temperature)
        .withColumn("regime", regime)
        .withColumns({"slope": slope, "intercept": intercept})
        .groupBy("region", "regime")
        .agg(
            count("*").alias("hour_count"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            sqrt(avg(residual * residual)).alias("residual_rmse"),
        )
    )


def fit_robust_response(demand: DataFrame, temperature: DataFrame) -> DataFrame:
    """Fit an outlier-robust Huber regression of hourly load on absolute degrees from the balance point, per region.

    The loss is quadratic for residuals up to 10% of the region's mean absolute load, and linear beyond that.
    """

    def fit_region(columns: dict[str, np.ndarray]) -> Columns | None:
        temperature_deviation = columns["discomfort"]
        load = columns["load"]
        delta = _HUBER_DELTA_FRACTION * np.abs(load).mean()
        if delta == 0 or np.ptp(temperature_deviation) == 0:
            return None
        return {
            "hour_count": len(load),
            **_fit_huber_regression(temperature_deviation, load, delta),
        }

    temperature_deviation = F.round(
        F.abs(col("temperature") - BALANCE_POINT_TEMPERATURE), 6
    ).alias("discomfort")
    observations = _hourly_observations(demand, temperature).select(
        "region", "hour", "load", temperature_deviation
    )
    fields = nullable_fields(LONG, "hour_count") + nullable_fields(
        REAL, "intercept", "slope", "mean_cost"
    )
    return apply_per_region(observations, "hour", fit_region, fields)


def _hourly_observations(demand: DataFrame, temperature: DataFrame) -> DataFrame:
    """Return the mean `load` and earliest `temperature` for each region and hour that has both."""
    loads = (
        with_hour(non_null_loads(demand))
        .groupBy("region", "hour")
        .agg(avg("load_mw").alias("load"))
    )
    return loads.join(
        hourly_temperature(non_null_temperatures(temperature)), ["region", "hour"]
    )


def _nearest_stations(
    region_lookup: DataFrame,
    target_regions: DataFrame,
    donor_regions: DataFrame,
    k: int,
) -> DataFrame:
    """Find the `k` nearest donor regions for each target region with coordinates, excluding self-matches."""
    locations = region_lookup.dropna(subset=["latitude", "longitude"]).select(
        col("region").alias("id"),
        to_unit_sphere("latitude", "longitude").alias("vector"),
    )
    join_condition = col("id").cast("string") == col("region")
    query_points = locations.join(target_regions, join_condition, "left_semi")

    # Ties are broken by lowest ID, so only the first k + 1 stations at the same location can ever be selected.
    stations = (
        locations.join(donor_regions, join_condition, "left_semi")
        .withColumn(
            "place_in_line",
            row_number().over(Window.partitionBy("vector").orderBy("id")),
        )
        .filter(col("place_in_line") <= k + 1)
    )
    return nearest_neighbours(
        query_points, materialize(stations, "stations"), k
    ).select(
        col("id").cast("string").alias("region"),
        col("neighbour").cast("string").alias("donor_region"),
        "rank",
        great_circle_km(col("distance")).alias("distance_km"),
    )


def _fit_huber_regression(x: np.ndarray, y: np.ndarray, delta: float) -> Columns:
    """Fit a line by minimising the mean Huber loss.

    Iteratively reweighted least squares (IRLS) steps guarantee descent, and Newton steps reach the exact minimum.
    """
    design = np.column_stack([np.ones_like(x), (x - x.mean()) / x.std()])

    def huber_loss(coefs: np.ndarray) -> float:
        abs_residual = np.abs(y - design @ coefs)
        clipped = np.minimum(abs_residual, delta)
        return np.mean(clipped * (abs_residual - clipped / 2))

    coefs = design.T @ y / len(y)
    for _ in range(_MAX_HUBER_ITERATIONS):
        residual = y - design @ coefs
        neg_gradient = design.T @ residual.clip(-delta, delta)
        weightings = (
            delta / np.maximum(np.abs(residual), delta),
            np.abs(residual) <= delta,
        )
        directions = [
            np.linalg.lstsq((design.T * weights) @ design, neg_gradient)[0]
            for weights in weightings
        ]
        best_coefs = min(
            (
                coefs + step_size * direction
                for direction in directions
                for step_size in (0.25, 1, 4, 32)
            ),
            key=huber_loss,
        )
        if huber_loss(best_coefs) >= huber_loss(coefs):
            break
        coefs = best_coefs
    else:
        raise ArithmeticError(
            f"The robust fit still improves after {_MAX_HUBER_ITERATIONS} steps"
        )
    slope = coefs[1] / x.std()
    return {
        "intercept": coefs[0] - slope * x.mean(),
        "slope": slope,
        "mean_cost": huber_loss(coefs),
    }
