"""Column expressions of the trip model: keys and derived classifications."""

from meterflow.functions.classify import (
    DAY_TYPES,
    DISTANCE_CATEGORIES,
    PAYMENT_METHODS,
    TIME_OF_DAY_BANDS,
    borough_region,
    day_type,
    distance_category,
    is_outlier,
    payment_method,
    time_of_day,
    tip_pct,
)
from meterflow.functions.keys import decimal_text, key_text, surrogate_key, timestamp_text

__all__ = [
    "DAY_TYPES",
    "DISTANCE_CATEGORIES",
    "PAYMENT_METHODS",
    "TIME_OF_DAY_BANDS",
    "borough_region",
    "day_type",
    "decimal_text",
    "distance_category",
    "is_outlier",
    "key_text",
    "payment_method",
    "surrogate_key",
    "time_of_day",
    "timestamp_text",
    "tip_pct",
]
