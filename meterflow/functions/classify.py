"""Business classifications of a trip, each a single ``CASE`` expression.

A null input falls through to the ``otherwise`` branch, as a SQL searched
CASE does: a null hour is 'overnight', a null distance 'very_long', a null
payment code 'other', a null weekday 'weekday', and a null measure never
makes a trip an outlier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Time-of-day bands: label, sort order and description, in band order.
TIME_OF_DAY_BANDS = [
    ("morning_rush", 1, "6am – 9am"),
    ("midday", 2, "10am – 3pm"),
    ("evening_rush", 3, "4pm – 7pm"),
    ("evening", 4, "8pm – 11pm"),
    ("overnight", 5, "12am – 5am"),
]
DAY_TYPES = ["weekday", "weekend"]
DISTANCE_CATEGORIES = ["short", "medium", "long", "very_long"]
# Payment codes of the meter and their labels; every other code is 'other'.
PAYMENT_LABELS = [("1", "credit_card"), ("2", "cash"), ("3", "no_charge"), ("4", "dispute")]
PAYMENT_METHODS = [label for _, label in PAYMENT_LABELS] + ["other"]
# Documented payment codes of the source.
PAYMENT_CODES = ["1", "2", "3", "4", "5", "6"]
# Boroughs of the zone list and the region each belongs to; any other text is 'unknown'.
BOROUGH_REGIONS = [
    ("Manhattan", "core"),
    ("Brooklyn", "outer"),
    ("Queens", "outer"),
    ("Bronx", "outer"),
    ("Staten Island", "outer"),
]
ACCEPTED_BOROUGHS = ["Manhattan", "Brooklyn", "Queens", "Bronx", "Staten Island", "EWR"]
REGIONS = ["core", "outer", "unknown"]

# Outlier limits, each exclusive: minutes, miles, amount charged.
MAX_DURATION_MINUTES = 300
MAX_DISTANCE_MILES = 100
MAX_TOTAL_AMOUNT = 500


def time_of_day(hour: Column) -> Column:
    return (
        F.when(hour.between(6, 9), "morning_rush")
        .when(hour.between(10, 15), "midday")
        .when(hour.between(16, 19), "evening_rush")
        .when(hour.between(20, 23), "evening")
        .otherwise("overnight")
    )


def day_type(day_of_week: Column) -> Column:
    """Sunday (1) and Saturday (7) are the weekend."""
    return F.when(day_of_week.isin(1, 7), "weekend").otherwise("weekday")


def distance_category(miles: Column) -> Column:
    return (
        F.when(miles < 1, "short")
        .when(miles < 5, "medium")
        .when(miles < 15, "long")
        .otherwise("very_long")
    )


def payment_method(payment_type: Column) -> Column:
    expr = None
    for code, label in PAYMENT_LABELS:
        expr = F.when(payment_type == code, label) if expr is None else expr.when(payment_type == code, label)
    return expr.otherwise("other")


def tip_pct(payment_type: Column, tip: Column, fare: Column) -> Column:
    """Tip as a percentage of the fare for card trips with a positive fare.

    Amounts carry at most two decimals, so both are taken as decimal(20,2);
    their quotient then keeps 18 decimals, enough for the rounding half away
    from zero to two places to be exact for any realistic fare.
    """
    cents = DecimalType(20, 2)
    ratio = tip.cast(cents) / fare.cast(cents) * F.lit(100)
    return F.when((payment_type == "1") & (fare > 0), F.round(ratio, 2)).cast(DecimalType(38, 2))


def is_outlier(duration_minutes: Column, miles: Column, total: Column) -> Column:
    return (
        F.coalesce(duration_minutes > MAX_DURATION_MINUTES, F.lit(False))
        | F.coalesce(miles > MAX_DISTANCE_MILES, F.lit(False))
        | F.coalesce(total > MAX_TOTAL_AMOUNT, F.lit(False))
    )


def borough_region(borough: Column) -> Column:
    expr = None
    for name, region in BOROUGH_REGIONS:
        expr = F.when(borough == name, region) if expr is None else expr.when(borough == name, region)
    return expr.otherwise("unknown")
