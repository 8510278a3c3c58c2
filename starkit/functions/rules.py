"""Business classifiers over English descriptions.

All tests are substring tests on the lower-cased text, evaluated on the small
code tables (never per fact row) and then joined to the facts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Channel groups: substrings that mark an app channel, then a web channel.
MOBILE_APP_KEYWORDS = ("mobile", "app", "ios", "android")
ONLINE_KEYWORDS = ("web", "online", "browser")

# One-time billing: 'once', 'single', or 'one' and 'time' joined by nothing,
# one hyphen or one white-space character.
ONE_TIME_PATTERN = r"once|single|one[-\s]?time"

# Billing periods per year by keyword, first match wins; one-time text is 0 and
# anything else 12.
PERIOD_KEYWORDS = (
    (("month",), 12.0),
    (("year", "annual"), 1.0),
    (("week",), 52.0),
    (("day",), 365.0),
)
DEFAULT_PERIODS = 12.0


def _contains_any(text: Column, words) -> Column:
    out = None
    for word in words:
        test = text.contains(word)
        out = test if out is None else (out | test)
    return out


def channel_group(description: Column) -> Column:
    """'Mobile App', 'Online', 'Other', or 'Unknown' for a NULL description."""
    text = F.lower(description)
    return (F.when(description.isNull(), F.lit("Unknown"))
            .when(_contains_any(text, MOBILE_APP_KEYWORDS), F.lit("Mobile App"))
            .when(_contains_any(text, ONLINE_KEYWORDS), F.lit("Online"))
            .otherwise(F.lit("Other")))


def is_one_time(description: Column) -> Column:
    """True when the description names a one-time payment; NULL text is false."""
    return F.coalesce(F.lower(description).rlike(ONE_TIME_PATTERN), F.lit(False))


def billing_type(description: Column) -> Column:
    """'One-time', 'Subscription', or 'Unknown' for a NULL description."""
    return (F.when(description.isNull(), F.lit("Unknown"))
            .when(is_one_time(description), F.lit("One-time"))
            .otherwise(F.lit("Subscription")))


def periods_per_year(description: Column) -> Column:
    """Billing periods per year as a double; NULL for a NULL description."""
    text = F.lower(description)
    expr = F.when(description.isNull(), F.lit(None).cast("double"))
    for words, periods in PERIOD_KEYWORDS:
        expr = expr.when(_contains_any(text, words), F.lit(periods))
    return expr.when(is_one_time(description), F.lit(0.0)).otherwise(F.lit(DEFAULT_PERIODS))
