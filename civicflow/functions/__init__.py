"""Column -> Column building blocks. All are native Spark expressions."""

from civicflow.functions.geo import (
    EARTH_RADIUS_MILES,
    MILES_PER_DEGREE,
    degrees_per_mile_lat,
    degrees_per_mile_lon,
    haversine_miles,
    site_link,
    to_double,
)
from civicflow.functions.rounding import round_half_away, round_half_even, zero_fill
from civicflow.functions.text import (
    case_fold_lower,
    case_fold_upper,
    contains_ci,
    equals_ci,
    normalize_name,
    normalize_names,
    type_key,
)
from civicflow.functions.timefns import (
    days_between,
    hours_between,
    month_name,
    ntz_literal,
    quarter_label,
    year_label,
    year_month_label,
)

__all__ = [
    "EARTH_RADIUS_MILES",
    "MILES_PER_DEGREE",
    "case_fold_lower",
    "case_fold_upper",
    "contains_ci",
    "days_between",
    "degrees_per_mile_lat",
    "degrees_per_mile_lon",
    "equals_ci",
    "haversine_miles",
    "hours_between",
    "month_name",
    "normalize_name",
    "normalize_names",
    "ntz_literal",
    "quarter_label",
    "round_half_away",
    "round_half_even",
    "site_link",
    "to_double",
    "type_key",
    "year_label",
    "year_month_label",
    "zero_fill",
]
