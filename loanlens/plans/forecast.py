"""Outlook of the book: balances by delinquency bucket in the coming months, and how
certain default rates are.

Both first reduce the panel to a small table whose size depends on the calendar, not on the
number of loans, and do their repeated arithmetic on that.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.catalog import DEFAULT_EXIT_CODES, KEY, PREPAID_EXIT_CODE, VINTAGE
from loanlens.functions.codes import delinquency_bucket, exit_code
from loanlens.operators.windows import LEVEL, M, loan_window

BUCKETS = ("0", "1", "2", "3", "4+")
FINAL_STATES = ("PREPAID", "DEFAULTED", "OTHER_EXITS", "AMORTISED")
OPEN = "OPEN"
INTERVAL_SCHEMA = f"{VINTAGE} string, LOANS bigint, ROWS bigint, DEFAULTS bigint, DEFAULT_RATE double, LOWER double, UPPER double"


def balance_moves(featured: DataFrame, history: int) -> DataFrame:
    """Balance that left each bucket for each state, over the ``history`` months before the
    latest one. State ``OPEN`` holds the open balance of the latest month."""
    w = loan_window()
    latest = featured.agg(F.max(M)).scalar()
    balance, code, bucket = F.col("CURRENT_ACTUAL_UPB"), exit_code("ZERO_BALANCE_CODE"), delinquency_bucket(LEVEL)
    rows = featured.where(F.col(M).isNotNull()).select(
        M, bucket.alias("_bucket"), balance.alias("_balance"), code.alias("_code"),
        (F.lead(M).over(w) == F.col(M) + 1).alias("_goes_on"), F.lead(bucket).over(w).alias("_to"),
        F.lead(balance).over(w).alias("_left"), F.lead(code).over(w).alias("_exit"),
    )
    is_open = F.col("_bucket").isNotNull() & F.col("_code").isNull() & (F.col("_balance") > 0)
    exit_state = F.when(F.col("_exit") == PREPAID_EXIT_CODE, "PREPAID").when(F.col("_exit").isin(*DEFAULT_EXIT_CODES), "DEFAULTED").otherwise("OTHER_EXITS")
    move = lambda state, amount: F.struct(state.alias("STATE"), amount.alias("BALANCE"))
    stays = F.col("_to").isNotNull() & F.col("_left").isNotNull()
    moves = (
        F.when(F.col(M) == latest, F.array(move(F.lit(OPEN), F.col("_balance"))))
        .when(~F.coalesce("_goes_on", F.lit(False)) | (F.col(M) < latest - history), None)
        .when(F.col("_exit").isNotNull(), F.array(move(exit_state, F.col("_balance"))))
        .when(stays, F.array(move(F.col("_to"), F.col("_left")), move(F.lit("AMORTISED"), F.col("_balance") - F.col("_left"))))
    )
    sent = rows.where(is_open).select("_bucket", F.explode(moves).alias("m"))
    return sent.groupBy("_bucket", "m.STATE").agg(F.sum("m.BALANCE").alias("BALANCE"))


def balance_forecast(featured: DataFrame, months: int = 24, history: int = 12) -> DataFrame:
    """Balance in every bucket and final state for the next ``months`` months.

    Each month a bucket sends on the shares of its balance that it sent over the last
    ``history`` months; what is prepaid, defaulted, otherwise gone or amortised adds up. A
    bucket without moves keeps its balance. The total is the same in every month. Only the
    shares (five buckets by nine states) reach the driver.
    """
    states = [*BUCKETS, *FINAL_STATES]
    sent, now = np.zeros((len(states), len(states))), np.zeros(len(states))
    for bucket, state, balance in balance_moves(featured, history).collect():
        if state == OPEN:
            now[states.index(bucket)] = balance
        else:
            sent[states.index(bucket), states.index(state)] = balance
    # The moves of a bucket add up to the balance that it held.
    held = sent.sum(axis=1, keepdims=True)
    shares = np.where(held > 0, sent / np.where(held > 0, held, 1), np.eye(len(states)))
    rows = []
    for ahead in range(months + 1):
        rows += [(ahead, state, float(balance)) for state, balance in zip(states, now)]
        now = now @ shares
    return featured.sparkSession.createDataFrame(rows, "MONTHS_AHEAD int, STATE string, BALANCE double")


def resampled_interval(draws: int, seed: int):
    """Interval of one vintage's default rate from resampled loans."""

    def interval(kinds: pd.DataFrame) -> pd.DataFrame:
        kinds = kinds.sort_values(["_rows", "_defaults"])
        loans, rows, defaults = (kinds[c].to_numpy() for c in ("_loans", "_rows", "_defaults"))
        total, n, d = int(loans.sum()), int(loans @ rows), int(loans @ defaults)
        rng = np.random.default_rng(seed)
        drawn = (rng.multinomial(total, loans / total) for _ in range(draws))
        lower, upper = np.quantile([taken @ defaults / (taken @ rows) for taken in drawn], [0.025, 0.975])
        return pd.DataFrame([(kinds[VINTAGE].iloc[0], total, n, d, d / n, lower, upper)], columns=[VINTAGE, "LOANS", "ROWS", "DEFAULTS", "DEFAULT_RATE", "LOWER", "UPPER"])

    return interval


def default_rate_intervals(settled: DataFrame, label: str, draws: int = 2000, seed: int = 7) -> DataFrame:
    """Default rate per vintage, and over ``ALL``, with its 95% interval.

    ``settled`` holds the loan-months that count. A loan contributes many dependent months, so
    whole loans are drawn with replacement, ``draws`` times. Loans with the same number of
    months and defaults are interchangeable: drawing how many of each kind are taken gives
    the same distribution, and the table of kinds stays small however many loans there are.
    The same rows always give the same interval.
    """
    months = [F.count("*").alias("_rows"), F.sum(F.col(label).cast("bigint")).alias("_defaults")]
    loans = settled.groupBy(VINTAGE, KEY).agg(*months)
    everywhere = loans.groupBy(KEY).agg(F.sum("_rows").alias("_rows"), F.sum("_defaults").alias("_defaults"))
    both = loans.select(VINTAGE, "_rows", "_defaults").union(everywhere.select(F.lit("ALL"), "_rows", "_defaults"))
    kinds = both.groupBy(VINTAGE, "_rows", "_defaults").agg(F.count("*").alias("_loans"))
    return kinds.groupBy(VINTAGE).applyInPandas(resampled_interval(draws, seed), INTERVAL_SCHEMA)
