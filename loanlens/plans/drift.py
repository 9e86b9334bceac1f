"""How far the distribution of each feature has moved between two periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loanlens.catalog import KEY, PERIOD
from loanlens.functions.months import month_index, parse_month
from loanlens.operators.dedupe import cut_panel, one_row_per_loan

NUMERIC_TYPES = ("int", "money", "rate")
SPAN = 1000  # values summed in one task: the cents of a thousand dollars, or one in a thousand texts


def _value(field: Row) -> Column:
    """The field's value as a number or a text; its missing-value code counts as null."""
    numeric = field.FIELD_TYPE in NUMERIC_TYPES
    value, code = F.col(field.FIELD_NAME).cast("double" if numeric else "string"), field.MISSING_CODE
    if code is not None:
        value = F.nullif(value, F.lit(float(code) if numeric else code))
    nothing = F.lit(None)
    return F.struct(
        F.lit(field.FIELD_NAME).alias("FEATURE"),
        (value if numeric else nothing.cast("double")).alias("NUMBER"),
        (nothing.cast("string") if numeric else value).alias("TEXT"),
    )


def _count_values(rows: DataFrame, fields: list[Row]) -> DataFrame:
    values = rows.select("TRAIN", "LATER", F.explode(F.array(*map(_value, fields))).alias("v"))
    return values.groupBy("v.FEATURE", "v.NUMBER", "v.TEXT").agg(F.sum("TRAIN").alias("TRAIN"), F.sum("LATER").alias("LATER"))


def value_counts(panel: DataFrame, loans: DataFrame, panel_fields: list[Row], loan_fields: list[Row], train_until: str) -> DataFrame:
    """Loan-months up to ``train_until`` and after it for every value of every field.

    Fields of the loan record are counted once per loan, weighted by its months, so that the
    panel is never joined with them.
    """
    month = month_index(parse_month(PERIOD))
    is_train = month <= month_index(parse_month(F.lit(train_until)))
    periods = {"TRAIN": is_train.cast("bigint"), "LATER": (~is_train).cast("bigint")}
    last = max((f.FIELD_NAME for f in panel_fields), key=panel.columns.index)
    monthly = cut_panel(panel, through=last).where(month.isNotNull()).withColumns(periods)
    months = panel.select(KEY, PERIOD).distinct().where(month.isNotNull()).withColumns(periods)
    per_loan = months.groupBy(KEY).agg(F.sum("TRAIN").alias("TRAIN"), F.sum("LATER").alias("LATER"))
    recorded = per_loan.join(one_row_per_loan(loans), KEY, "left")
    return _count_values(monthly, panel_fields).unionByName(_count_values(recorded, loan_fields))


def feature_drift(counts: DataFrame) -> DataFrame:
    """Per feature: the shares missing in both periods, and the distance of its distributions.

    Numbers: the largest difference between the cumulative shares of both periods at any value.
    Texts: half the summed differences between the shares of each value. Cumulative counts are
    taken within spans of values and added to the totals of the spans before, so a feature with
    very many values is spread over many tasks.
    """
    is_null = F.col("NUMBER").isNull() & F.col("TEXT").isNull()
    missing = counts.groupBy("FEATURE").agg(
        *[(F.sum(F.when(is_null, F.col(p)).otherwise(0)) / F.nullif(F.sum(p), F.lit(0))).alias(f"{p}_MISSING") for p in ("TRAIN", "LATER")]
    )
    span = F.coalesce(F.floor(F.col("NUMBER") / SPAN), F.pmod(F.xxhash64("TEXT"), F.lit(SPAN)))
    present = counts.where(~is_null).withColumn("_span", span)
    feature = Window.partitionBy("FEATURE")
    before = feature.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = present.groupBy("FEATURE", "_span").agg(F.sum("TRAIN").alias("t"), F.sum("LATER").alias("l")).select(
        "FEATURE", "_span",
        *[F.coalesce(F.sum(p).over(before), F.lit(0)).alias(f"{p}_before") for p in "tl"],
        *[F.nullif(F.sum(p).over(feature), F.lit(0)).alias(f"{p}_all") for p in "tl"],
    )
    within = Window.partitionBy("FEATURE", "_span").orderBy("NUMBER").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = {p: F.sum(c).over(within) + F.col(f"{p}_before") for p, c in (("t", "TRAIN"), ("l", "LATER"))}
    placed = present.join(spans, ["FEATURE", "_span"]).select(
        "FEATURE", "NUMBER",
        F.abs(up_to["t"] / F.col("t_all") - up_to["l"] / F.col("l_all")).alias("_cumulative"),
        F.abs(F.col("TRAIN") / F.col("t_all") - F.col("LATER") / F.col("l_all")).alias("_single"),
    )
    largest = F.max(F.when(F.col("NUMBER").isNotNull(), F.col("_cumulative")))
    moved = F.sum(F.when(F.col("NUMBER").isNull(), F.col("_single"))) / 2
    # Rounded sums of shares may end a little above 1.
    distance = placed.groupBy("FEATURE").agg(F.coalesce(largest, moved).alias("_distance"))
    drift = F.when(F.col("_distance") > 1, 1.0).otherwise(F.col("_distance"))
    return missing.join(distance, "FEATURE", "left").select("FEATURE", "TRAIN_MISSING", "LATER_MISSING", drift.alias("DRIFT"))
