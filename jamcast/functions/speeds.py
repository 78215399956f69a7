"""Average speeds, speed classes and congestion status."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jamcast.functions.columns import ColumnLike, as_column

# Speeds are binned into seven classes of 10 km/h, the last open-ended. Classes 0 to 3 are congested.
CLASS_WIDTH = 10
N_CLASSES = 7
FIRST_CLEAR_CLASS = 4
CLEAR_SPEED = FIRST_CLEAR_CLASS * CLASS_WIDTH
CLEAR = "clear"
CONGESTED = "congested"

# Sentinel feature value for a minute with no bucket. Real averages are always positive.
MISSING_SPEED = -59.0


def average_speed(
    speed_sum: ColumnLike = "speed_sum", vehicle_count: ColumnLike = "vehicle_count"
) -> Column:
    """Divide the speed sum by the vehicle count, returning null if the count is zero."""
    return F.try_divide(speed_sum, vehicle_count)


def weighted_average_speed() -> Column:
    """Aggregate buckets into an average speed weighted by vehicle count."""
    return average_speed(F.sum("speed_sum"), F.sum("vehicle_count"))


def speed_class(speed: ColumnLike) -> Column:
    """Bin an average speed into its class, preserving nulls."""
    bin_index = F.floor(as_column(speed) / CLASS_WIDTH)
    return (
        F.when(bin_index >= N_CLASSES, N_CLASSES - 1).otherwise(bin_index).cast("int")
    )


def class_midpoint(class_id: ColumnLike) -> Column:
    """Return the midpoint of a class's speed range."""
    return (as_column(class_id) + 0.5) * CLASS_WIDTH


def is_congested(speed: ColumnLike = "avg_speed") -> Column:
    """Check whether a speed indicates congestion."""
    return as_column(speed) < CLEAR_SPEED


def is_congested_class(class_id: ColumnLike) -> Column:
    """Check whether a speed class indicates congestion."""
    return as_column(class_id) < FIRST_CLEAR_CLASS


def _congestion_status(congested: Column) -> Column:
    return F.when(congested, CONGESTED).when(~congested, CLEAR)


def speed_to_congestion_status(speed: ColumnLike = "avg_speed") -> Column:
    """Map a speed to ``clear`` or ``congested``, preserving nulls."""
    return _congestion_status(is_congested(speed))


def class_to_congestion_status(class_id: ColumnLike = "predicted_class") -> Column:
    """Map a speed class to ``clear`` or ``congested``, preserving nulls."""
    return _congestion_status(is_congested_class(class_id))


def fill_missing_speed(speed: ColumnLike) -> Column:
    """Replace null speeds with the ``MISSING_SPEED`` sentinel."""
    return F.coalesce(speed, F.lit(MISSING_SPEED))


def count_missing(features: ColumnLike = "features") -> Column:
    """Count the ``MISSING_SPEED`` values in a feature vector."""
    return F.size(F.filter(features, lambda speed: speed == MISSING_SPEED))
