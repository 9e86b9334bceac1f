"""Scorecard bins: features cut into groups of loans with their weight of evidence.

The loans are first counted per feature and value, so a bin is chosen from one row per
value, however many loans there are. The formats of the loan fields bound those values:
scores, ratios and rates have a few digits, and text fields hold codes or names.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = "FEATURE string, BIN int, LOWER double, UPPER double, LEVELS array<string>, LOANS bigint, DEFAULTS bigint"


def _rate(group: dict) -> float:
    return group["defaults"] / group["loans"]


def _merged(a: dict, b: dict) -> dict:
    return {k: a[k] + b[k] for k in ("values", "loans", "defaults")}


def _filled(values: list[dict], smallest: float) -> list[dict]:
    """Neighbouring values joined from the left until each group has ``smallest`` loans. The
    rest joins the last group; alone, it may stay smaller."""
    groups: list[dict] = []
    for value in values:
        if groups and groups[-1]["loans"] < smallest:
            groups[-1] = _merged(groups[-1], value)
        else:
            groups.append(value)
    if len(groups) > 1 and groups[-1]["loans"] < smallest:
        last = groups.pop()
        groups[-1] = _merged(groups[-1], last)
    return groups


def _monotone(groups: list[dict], sign: int) -> list[dict]:
    """Neighbours merged until default rates only rise (``sign`` 1) or only fall (-1)."""
    kept: list[dict] = []
    for group in groups:
        kept.append(group)
        while len(kept) > 1 and sign * (kept[-2]["defaults"] * kept[-1]["loans"] - kept[-1]["defaults"] * kept[-2]["loans"]) > 0:
            last = kept.pop()
            kept[-1] = _merged(kept[-1], last)
    return kept


def numeric_bins(values: list[dict], share: float) -> list[dict]:
    """Ranges of sorted values with at least ``share`` of the loans each and default rates
    that go one way; of the two ways, the one that leaves more ranges."""
    groups = _filled(values, share * sum(v["loans"] for v in values))
    return max(_monotone(groups, 1), _monotone(groups, -1), key=len)


def text_bins(values: list[dict], share: float) -> list[dict]:
    """Common values alone, rare ones joined with others of a similar default rate. Rare values
    that stay too few together join the common value whose rate is nearest."""
    smallest = share * sum(v["loans"] for v in values)
    common = [v for v in values if v["loans"] >= smallest]
    rare = _filled(sorted((v for v in values if v["loans"] < smallest), key=lambda v: (_rate(v), v["values"])), smallest)
    if common and len(rare) == 1 and rare[0]["loans"] < smallest:
        rest = rare.pop()
        nearest = min(range(len(common)), key=lambda i: (abs(_rate(common[i]) - _rate(rest)), common[i]["values"]))
        common[nearest] = _merged(common[nearest], rest)
    return sorted(common + rare, key=lambda v: (_rate(v), v["values"]))


def _feature_bins(counts: pd.DataFrame, share: float) -> pd.DataFrame:
    """All bins of one feature from its counts per value."""
    feature = counts["FEATURE"].iloc[0]
    numeric = counts["NUMBER"].notna().any()
    column = "NUMBER" if numeric else "TEXT"
    known = counts[counts[column].notna()].sort_values(column)
    values = [
        {"values": [v], "loans": int(n), "defaults": int(d)}
        for v, n, d in zip(known[column], known["LOANS"], known["DEFAULTS"])
    ]
    groups = (numeric_bins if numeric else text_bins)(values, share) if values else []
    rows = []
    for i, g in enumerate(groups):
        lower = g["values"][0] if numeric and i > 0 else None
        upper = groups[i + 1]["values"][0] if numeric and i + 1 < len(groups) else None
        rows.append((feature, i + 1, lower, upper, None if numeric else sorted(g["values"]), g["loans"], g["defaults"]))
    missing = counts[counts[column].isna()]
    if len(missing):
        rows.append((feature, len(groups) + 1, None, None, None, int(missing["LOANS"].sum()), int(missing["DEFAULTS"].sum())))
    return pd.DataFrame(rows, columns=["FEATURE", "BIN", "LOWER", "UPPER", "LEVELS", "LOANS", "DEFAULTS"])


def scorecard_bins(loans: DataFrame, features: Sequence[str], label: str, share: float = 0.05) -> DataFrame:
    """Bins of every feature with weight of evidence (``WOE``) and information value (``IV``).

    Each loan is in one bin per feature; missing values (NaN included) have their own. Other
    bins hold at least ``share`` of the feature's known values. ``WOE`` is null for a bin
    without defaults or without other loans, and ``IV`` leaves such bins out.
    """
    values = []
    for c in features:
        text = isinstance(loans.schema[c].dataType, T.StringType)
        number = F.lit(None).cast("double") if text else F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        values.append(
            F.struct(
                F.lit(c).alias("FEATURE"),
                number.alias("NUMBER"),
                (F.col(c) if text else F.lit(None).cast("string")).alias("TEXT"),
            )
        )
    counts = (
        loans.select(F.explode(F.array(*values)).alias("v"), F.col(label).cast("bigint").alias("_default"))
        .groupBy("v.FEATURE", "v.NUMBER", "v.TEXT")
        .agg(F.count("*").alias("LOANS"), F.sum("_default").alias("DEFAULTS"))
    )
    bins = counts.groupBy("FEATURE").applyInPandas(lambda pdf: _feature_bins(pdf, share), BINS)
    # Every loan is in one bin per feature, so a feature's bins add up to all loans.
    totals = bins.groupBy("FEATURE").agg(F.sum("DEFAULTS").alias("_bad"), F.sum(F.col("LOANS") - F.col("DEFAULTS")).alias("_good"))
    good = F.try_divide(F.col("LOANS") - F.col("DEFAULTS"), F.col("_good"))
    bad = F.try_divide(F.col("DEFAULTS"), F.col("_bad"))
    weighed = bins.join(totals, "FEATURE").withColumn("WOE", F.when((good > 0) & (bad > 0), F.ln(good / bad)))
    values_of = weighed.groupBy("FEATURE").agg(F.coalesce(F.sum((good - bad) * F.col("WOE")), F.lit(0.0)).alias("IV"))
    return weighed.drop("_bad", "_good").join(values_of, "FEATURE")
