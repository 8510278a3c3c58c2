"""Typing of integer and money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkit.functions.text import in_steps, null_tokens, trimmed

# Sign, whole digits, fraction digits and exponent of a decimal number.
_NUMBER = r"^([+-]?)(\d*)(?:\.(\d*))?(?:[eE]([+-]?\d{1,9}))?$"
MONEY_TYPE = "decimal(18,4)"


def _whole_number(text: Column) -> Column:
    sign, whole, fraction, exponent = (F.regexp_extract(text, _NUMBER, i) for i in (1, 2, 3, 4))
    digits = F.concat(whole, fraction)
    # Digits behind the decimal point once the exponent is applied; they must all be zero.
    behind = F.length(fraction) - F.coalesce(exponent.try_cast("int"), F.lit(0))
    before = F.when(behind > 0, F.substring(digits, F.lit(1), F.greatest(F.length(digits) - behind, F.lit(0)))).otherwise(
        F.concat(digits, F.repeat(F.lit("0"), F.least(-behind, F.lit(20)))))
    rest = F.when(behind > 0, F.right(digits, behind)).otherwise("")
    exact = F.when((digits != "") & rest.rlike("^0*$"), F.concat(sign, F.lit("0"), before).try_cast("bigint"))
    return F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint")).otherwise(exact)


def parse_whole_number(col: Column) -> Column:
    """Type integer text as bigint.

    Accepts a decimal number with optional sign, fraction or exponent whose value
    is whole and within the signed 64-bit range (' 17 ', '17.0', '18e1', '-5').
    Fractional values, junk and missing-value tokens give NULL.  Non-string input
    (already numeric) is cast directly.
    """
    return in_steps(col.cast("string"), lambda raw: trimmed(null_tokens(raw)), _whole_number)


def parse_money(col: Column) -> Column:
    """Type money text: keep only digits, '.' and '-', then read decimal(18,4).

    An empty remainder or one that is not a single valid number gives NULL, so
    '$0.99' is 0.99, '2,99' is 299 (a comma is not a decimal mark), '(5.00)' is 5.
    """
    digits = F.regexp_replace(col.cast("string"), r"[^0-9.\-]", "")
    return F.when(digits != "", digits.try_cast(MONEY_TYPE))
