"""Balance arithmetic: implied property value and the scheduled amortisation path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.text import col_of


def safe_divide(num: Column, den: Column) -> Column:
    """Division that gives null (never an error or infinity) for a zero divisor."""
    return F.when(den != 0, num / den)


def implied_property_value(original_upb: Column | str, ltv: Column | str) -> Column:
    """Property value at origination: ``ORIGINAL_UPB / (LTV / 100)``."""
    return safe_divide(col_of(original_upb).cast("double"), col_of(ltv).cast("double") / 100.0)


def upb_ratio(current_upb: Column | str, original_upb: Column | str) -> Column:
    """Share of the original balance still outstanding."""
    return safe_divide(col_of(current_upb).cast("double"), col_of(original_upb).cast("double"))


def scheduled_upb(original_upb: Column | str, annual_rate: Column | str, term: Column | str, age: Column | str) -> Column:
    """Balance a level-payment loan would have after ``age`` payments.

    With monthly rate ``r = annual_rate / 1200``, term ``N`` and age ``a``
    clamped to ``0..N``: ``upb * ((1+r)^N - (1+r)^a) / ((1+r)^N - 1)``; a zero
    rate amortises linearly, ``upb * (1 - a/N)``. Null in, null out; a zero term
    gives null.
    """
    upb = col_of(original_upb).cast("double")
    r = col_of(annual_rate).cast("double") / 1200.0
    n = col_of(term).cast("double")
    raw_age = col_of(age).cast("double")
    a = F.when(raw_age.isNotNull() & n.isNotNull(), F.least(F.greatest(raw_age, F.lit(0.0)), n))
    growth_n = F.pow(1.0 + r, n)
    growth_a = F.pow(1.0 + r, a)
    amortising = safe_divide(upb * (growth_n - growth_a), growth_n - 1.0)
    linear = upb * (1.0 - safe_divide(a, n))
    return F.when(n == 0, F.lit(None).cast("double")).when(r == 0, linear).otherwise(amortising)
