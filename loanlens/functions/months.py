"""``YYYYMM`` month fields: parsing, month arithmetic and a sortable month index.

Every window in the library orders by the integer month index, so all the
features of a loan-month share one sort.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.text import col_of

VALID_MONTH = r"^[1-9][0-9]{3}(0[1-9]|1[0-2])$"


def parse_month(c: Column | str) -> Column:
    """First day of a ``YYYYMM`` month; null for null or any other text."""
    t = F.trim(col_of(c))
    return F.when(
        t.rlike(VALID_MONTH),
        F.make_date(F.substring(t, 1, 4).cast("int"), F.substring(t, 5, 2).cast("int"), F.lit(1)),
    )


def is_invalid_month(c: Column | str) -> Column:
    """True for present text, blank included, that is not a valid ``YYYYMM`` month."""
    return ~F.trim(col_of(c)).rlike(VALID_MONTH)


def month_index(date_col: Column | str) -> Column:
    """Months since year 0: ``year * 12 + month - 1``; consecutive months differ by 1."""
    d = col_of(date_col)
    return F.year(d) * 12 + F.month(d) - 1


def month_from_index(index: Column | str) -> Column:
    """Inverse of :func:`month_index`: the first day of that month."""
    i = col_of(index)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def months_between_dates(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later``."""
    return month_index(later) - month_index(earlier)
