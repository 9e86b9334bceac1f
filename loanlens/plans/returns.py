"""The yearly return that a loan earned its investor until it left the book."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.catalog import KEY
from loanlens.operators.windows import M, loan_window, whole_history


def _last_root(powers: np.ndarray, flows: np.ndarray, above: float = 0.0) -> float | None:
    """The largest x in (``above``, 1] at which the sum of ``flows * x ** powers`` is zero.

    Positive and negative terms each grow with x, which bounds the sum and its slope over an
    interval. Intervals that cannot hold a root are dropped, those with a steady slope are
    bisected, and all others are halved.
    """

    def total(x: float) -> float:
        return math.fsum(flows * x**powers)

    def bounds(factors: np.ndarray, exponents: np.ndarray, low: float, high: float) -> tuple[float, float]:
        at_low, at_high = factors * low**exponents, factors * high**exponents
        return np.minimum(at_low, at_high).sum(), np.maximum(at_low, at_high).sum()

    slopes, slope_powers = flows * powers, np.maximum(powers - 1, 0)
    spans = [(above, 1.0)]
    while spans:
        low, high = spans.pop()
        least, most = bounds(flows, powers, low, high)
        if least > 0 or most < 0:
            continue
        middle = (low + high) / 2
        flattest, steepest = bounds(slopes, slope_powers, low, high)
        if high - low < 1e-14:
            return middle
        if flattest < 0 < steepest:
            spans += [(low, middle), (middle, high)]
            continue
        at_high = total(high)
        if at_high == 0:
            return high
        if total(low) * at_high > 0:
            continue
        while low < middle < high:
            low, high = (low, middle) if total(middle) * at_high > 0 else (middle, high)
            middle = (low + high) / 2
        return middle
    return None


def rate_of_return(months: np.ndarray, flows: np.ndarray) -> float | None:
    """The rate per month, above -1, at which ``flows`` (the payment first, as a negative
    amount) add up to nothing when discounted to the first month; the one closest to 0 of
    several, None without one or where nothing was paid.

    Rates from 0 on are roots in the discount factor 1 / (1 + rate), and rates below 0 are
    roots of the same sum in 1 + rate; both lie between 0 and 1.
    """
    if len(flows) < 2 or flows[0] == 0:
        return None
    months, flows = months[flows != 0], flows[flows != 0]
    factor = _last_root((months - months[0]).astype(float), flows)
    rate = None if factor is None else 1 / factor - 1
    nearer = 0.0 if rate is None else max(0.0, 1 - rate)
    growth = _last_root((months[-1] - months).astype(float), flows, nearer) if nearer < 1 else None
    return rate if growth is None else growth - 1


@F.pandas_udf(T.DoubleType())
def _monthly_rate(months: pd.Series, flows: pd.Series) -> pd.Series:
    return pd.Series([rate_of_return(m, f) for m, f in zip(months, flows)], dtype="float64")


def loan_yield(featured: DataFrame) -> DataFrame:
    """Yearly return in percent of every loan with an exit code, over its months up to the exit.

    The first month's balance is paid. Each later month returns what the balance fell by, and
    interest for the months since the row before; the exit returns the whole balance less the
    loss. Months without a balance or a readable date are left out. Null for a loan with a
    single row, with nothing paid, or whose returns no rate explains.
    """
    month, balance = F.col(M), F.col("CURRENT_ACTUAL_UPB")
    exit_month = F.min(F.when(F.col("ZERO_BALANCE_CODE").isNotNull(), month)).over(whole_history())
    rows = featured.where(month.isNotNull()).withColumn("_exit", exit_month)
    rows = rows.where((month == F.col("_exit")) | ((month < F.col("_exit")) & balance.isNotNull()))
    is_exit = month == F.col("_exit")
    earlier = {c: F.lag(c).over(loan_window()) for c in (M, "CURRENT_ACTUAL_UPB", "CURRENT_INTEREST_RATE")}
    owed, rate = earlier["CURRENT_ACTUAL_UPB"], F.coalesce(earlier["CURRENT_INTEREST_RATE"], F.lit(0.0))
    interest = owed * rate / 1200 * (month - earlier[M])
    loss = F.when(is_exit, F.coalesce("ACTUAL_LOSS_CALCULATION", F.lit(0.0))).otherwise(0.0)
    returned = owed - F.when(is_exit, 0.0).otherwise(balance) + interest + loss
    flow = F.when(earlier[M].isNull(), -F.coalesce(balance, F.lit(0.0))).otherwise(returned)
    exit_date = F.when(is_exit, F.col("MONTHLY_REPORTING_PERIOD"))
    flows = rows.select(KEY, M, flow.alias("_flow"), exit_date.alias("_date")).groupBy(KEY).agg(
        F.max("_date").alias("EXIT_MONTH"), F.sort_array(F.collect_list(F.struct(M, "_flow"))).alias("_flows")
    )
    return flows.select(KEY, "EXIT_MONTH", (1200 * _monthly_rate(f"_flows.{M}", "_flows._flow")).alias("ANNUAL_YIELD"))
