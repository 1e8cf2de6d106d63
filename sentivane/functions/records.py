"""Record-level column functions: label names and stored geo strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric class labels and their names: 0 negative, 1 positive, 2 neutral.
LABEL_NAMES = {0.0: "negative", 1.0: "positive", 2.0: "neutral"}

# Output column holding each label's probability.
PROBABILITY_COLUMNS = {0.0: "p_negative", 1.0: "p_positive", 2.0: "p_neutral"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_name(label: Column | str) -> Column:
    """Lower-case class name for reports; null for any other label."""
    label = _col(label)
    expr = None
    for value, name in LABEL_NAMES.items():
        expr = F.when(label == value, name) if expr is None else expr.when(label == value, name)
    return expr


def label_title(label: Column | str) -> Column:
    """Capitalised class name for the opinion digest; null for any other label."""
    return F.initcap(label_name(label))


def java_double_string(x: Column | str) -> Column:
    """A double written as Java's ``Double.toString`` writes it.

    Spark's cast of a double to string already follows that format: at least
    one digit after the point, and scientific notation below 0.001 or from
    10^7 up.
    """
    return _col(x).cast("string")


def geo_string(latitude: Column | str, longitude: Column | str) -> Column:
    """``GeoLocation{latitude=A, longitude=B}`` when both are present, else ``""``."""
    lat, lon = _col(latitude), _col(longitude)
    text = F.concat(F.lit("GeoLocation{latitude="), java_double_string(lat),
                    F.lit(", longitude="), java_double_string(lon), F.lit("}"))
    return F.when(lat.isNotNull() & lon.isNotNull(), text).otherwise(F.lit(""))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))
