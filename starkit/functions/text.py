"""Text cleanup rules shared by every source."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens of the CSV extract.  A text value equal to one of these
# (exactly: case and surrounding spaces matter) is read as NULL.
NA_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
)


def null_tokens(col: Column) -> Column:
    """NULL when the text equals a missing-value token, else the text unchanged."""
    return F.when(~col.isin(*NA_TOKENS), col)


# White space stripped from both ends of a value: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def trimmed(col: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(col, F.lit(WHITESPACE))


def in_steps(col: Column, *steps: Callable[[Column], Column]) -> Column:
    """The steps applied to a value one after another, the result of each bound to a name.

    A rule that uses its input several times then stands once in the plan, also where Spark copies it into a
    filter.  Spelled out, long rules make generated methods that Java no longer compiles, which then run many
    times slower.
    """
    values = F.array(col)
    for step in steps:
        values = F.transform(values, step)
    return values.getItem(0)


def snake_case(name: str) -> str:
    """A header in lower case, with one underscore for each run of '/', '-', white
    space and underscores inside it.  Camel case and other punctuation stay."""
    return re.sub(r"[-/_\s]+", "_", name.strip()).lower()
