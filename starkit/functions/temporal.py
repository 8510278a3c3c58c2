"""Typing of date and time text as zone-less timestamps.

The extract writes dates in several shapes.  Most values already have a form that
Spark's own cast reads; the others are put into that form by one replacement.
``try_cast`` turns impossible dates into NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkit.functions.text import in_steps, null_tokens, trimmed

# Accepted shapes, in priority order (single letters accept unpadded fields):
#   yyyy-M-d | yyyy-M-d H:m | yyyy-M-d H:m:s | yyyy-M-d H:m:s.<1-9 digit fraction>
#   M/d/yyyy | M/d/yyyy H:m            (month first)
#   d-MMM-yyyy                         (English month abbreviation)
#   ISO-8601 with 'T', optional fraction and optional UTC offset; the offset is
#   dropped and the wall clock kept.
DASH_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,9})?)?)?$"
SLASH_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}( \d{1,2}:\d{1,2})?$"
MONTH_NAME_PATTERN = r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
ISO_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)$"

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# Years that a nanosecond-resolution timestamp can hold; others are treated as
# sentinels (for example the open-ended 9999-01-01) and become NULL.
MIN_YEAR = 1678
MAX_YEAR = 2261

# Month/year expiry text: M/YY, MM/YY or MM/YYYY.  Two-digit years from 69 are 19xx.
EXPIRY_PATTERN = r"^(\d{1,2})/(\d{2}|\d{4})$"
TWO_DIGIT_YEAR_PIVOT = 69


def _stamp(text: Column, expiry: bool) -> Column:
    """The timestamp of a cleaned text in the first shape that fits, whatever its year."""
    months = F.create_map(*[F.lit(x) for i, name in enumerate(MONTH_ABBREVIATIONS, 1) for x in (name, str(i))])
    day, month, year = (F.split_part(text, F.lit("-"), F.lit(i)) for i in (1, 2, 3))
    shapes = [
        (DASH_PATTERN, text),
        (ISO_PATTERN, F.regexp_replace(text, ISO_OFFSET, "")),
        (SLASH_PATTERN, F.regexp_replace(text, r"^(\d+)/(\d+)/(\d+)", "$3-$1-$2")),
        (MONTH_NAME_PATTERN, F.concat_ws("-", year, months[F.lower(month)], day)),
    ]
    if expiry:
        month, year = (F.split_part(text, F.lit("/"), F.lit(i)) for i in (1, 2))
        century = F.when(F.length(year) == 4, "").when(year >= str(TWO_DIGIT_YEAR_PIVOT), "19").otherwise("20")
        shapes.insert(0, (EXPIRY_PATTERN, F.concat(century, year, F.lit("-"), month, F.lit("-1"))))
    return F.coalesce(*[F.when(text.rlike(pattern), plain.try_cast("timestamp_ntz")) for pattern, plain in shapes])


def _in_range(stamp: Column) -> Column:
    first, end = (F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz") for year in (MIN_YEAR, MAX_YEAR + 1))
    return F.when((stamp >= first) & (stamp < end), stamp)


def _parsed(text: Column, expiry: bool = False) -> Column:
    """Text that reads just as Spark writes its timestamp, which is most of it, needs none of the slower rules."""
    plain = text.try_cast("timestamp_ntz")
    ruled = in_steps(text, lambda raw: trimmed(null_tokens(raw)), lambda clean: _stamp(clean, expiry), lambda stamp: _in_range(stamp))
    return F.when(plain.cast("string") == text, _in_range(plain)).otherwise(ruled)


def with_column_fallback(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Parse like ``with_timestamps``, except that ISO-8601 text is accepted in a
    column only when no value of that column matches one of the fixed shapes.

    This reproduces a whole-column fallback: one plain date in a column turns its
    ISO-offset values to NULL.  The decision is one boolean per column, taken by
    a single aggregate before the parse.
    """
    fixed = "|".join(f"({p})" for p in (DASH_PATTERN, SLASH_PATTERN, MONTH_NAME_PATTERN))
    texts = {name: trimmed(null_tokens(text)) for name, text in columns.items()}
    flags = df.agg(*[F.max(F.coalesce(t.rlike(fixed), F.lit(False))).alias(f"c{i}")
                     for i, t in enumerate(texts.values())]).first()
    marked = df.withColumns({f"__iso_{i}": t.rlike(ISO_PATTERN) for i, t in enumerate(texts.values())})
    parsed = with_timestamps(marked, columns)
    for i, name in enumerate(columns):
        if flags[f"c{i}"]:
            parsed = parsed.withColumn(name, F.when(F.coalesce(F.col(f"__iso_{i}"), F.lit(False)), F.lit(None))
                                       .otherwise(F.col(name)))
    return parsed.drop(*[f"__iso_{i}" for i in range(len(columns))])


def with_timestamps(df: DataFrame, columns: dict[str, Column], expiry: frozenset = frozenset()) -> DataFrame:
    """Add one ``timestamp_ntz`` column per entry of ``columns`` (output name -> text).

    Output names listed in ``expiry`` use the month/year expiry rule first.
    """
    return df.withColumns({name: _parsed(text, name in expiry) for name, text in columns.items()}) if columns else df


def parse_timestamp(col: Column) -> Column:
    """Type date/time text as ``timestamp_ntz`` (microseconds); NULL when no shape fits."""
    return _parsed(col)


def parse_expiry(col: Column) -> Column:
    """Type card/wallet expiry text as the first instant of its month.

    'M/YY', 'MM/YY' and 'MM/YYYY' with a month from 1 to 12 give day 1 at 00:00;
    two-digit years 69-99 are 19xx and 00-68 are 20xx.  A month of 0 or above 12
    gives NULL.  Any other text follows ``parse_timestamp``.
    """
    return _parsed(col, expiry=True)


def seconds_between(start: Column, end: Column) -> Column:
    """End minus start in seconds with microsecond fractions; negative when the end
    is earlier, NULL when either bound is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


MICROS_PER_DAY = 86_400_000_000


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole 24-hour days elapsed from start to end, rounded down.  Calendar
    midnights are not counted: a span inside one day is 0."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY))
