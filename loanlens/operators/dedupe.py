"""Choosing one row per key without ever gathering a key's rows in one task.

The winner of each key is the row with the greatest ordering tuple, found by a
``max`` over a struct. ``max`` is decomposable, so every map task first reduces
its own rows to one per key (partial aggregation) before the shuffle. A key that
holds a third of all rows therefore ships at most one row per map task, and the
result does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.catalog import DELIVERED_AT, KEY, PERIOD

_WINNER = "_winner"


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the greatest by ``order``, then by every column in
    table order; nulls rank lowest. Exact repeats collapse into one row."""
    ranked = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    everything = [F.col(c) for c in df.columns]
    winner = df.groupBy(*keys).agg(F.max(F.struct(*ranked, *everything)).alias(_WINNER))
    # Key columns come from the grouping itself, so the result keeps the hash
    # partitioning on the keys, which a following join on all of them can use.
    return winner.select(*[F.col(c) if c in keys else F.col(f"{_WINNER}.{c}").alias(c) for c in df.columns])


def cut_panel(panel: DataFrame, period: str = PERIOD, through: str | None = None) -> DataFrame:
    """One row per loan and reporting month: the latest delivery, then the greater
    current balance, then the greater later columns in table order.

    Re-deliveries and restated loan-months collapse to the row that the servicer
    sent last. Run it on the delivered text month so that rows with unreadable
    months are kept apart rather than merged.

    ``through`` names the last column (in table order) the caller needs. The
    tie-break is lexicographic in table order, so the greatest prefix of the
    ordering tuple is the prefix of the greatest tuple: cutting on the columns up
    to ``through`` gives exactly the values the full cut gives for them, and the
    Parquet scan reads only those columns.
    """
    columns = panel.columns
    if through is not None:
        keep = columns[: columns.index(through) + 1]
        keep = [c for c in keep if c not in (KEY, period, DELIVERED_AT)]
        panel = panel.select(KEY, period, *keep, DELIVERED_AT)
    return latest_per_key(panel, [KEY, period], [DELIVERED_AT, "CURRENT_ACTUAL_UPB"])


def one_row_per_loan(loans: DataFrame) -> DataFrame:
    """One loan record per key: the latest delivery, then the greater columns in
    table order. Identical repeated records count once."""
    return latest_per_key(loans, [KEY], [DELIVERED_AT])
