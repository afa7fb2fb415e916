"""Convert monetary values stored as doubles to exact amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

from martwright.functions.columns import ColumnOrName, as_column


def to_hundredths(value: ColumnOrName, precision: int) -> Column:
    """Convert a double's shortest decimal representation to integer hundredths, rounding half away from zero.

    Returns null if the value is not finite or needs more than ``precision`` digits (at most 15). Spark casts
    doubles to decimal via a string, so that cast is only a fallback for the few values that need rounding.
    """
    value = as_column(value)
    rounded = rint(value * 100)
    is_exact = (rounded / 100 == value) & (F.abs(rounded) < 10**precision)
    decimal_fallback = value.try_cast(f"decimal({precision}, 2)") * 100
    return when(is_exact, rounded.cast("long")).otherwise(decimal_fallback.cast("long"))
