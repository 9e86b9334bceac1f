"""Portfolio reports over the cut panel: default rates, vintage curves, roll
rates, exits and the monthly book. All are aggregations with map-side partial
aggregation; windows run over one loan's months or over small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.catalog import DEFAULT_EXIT_CODES, KEY, PERIOD, PREPAID_EXIT_CODE, VINTAGE
from loanlens.functions.codes import delinquency_bucket, exit_code, exit_text
from loanlens.functions.months import month_from_index
from loanlens.operators.windows import EVENT, LEVEL, M, loan_window


def settled_months(featured: DataFrame, latest_month: DataFrame, horizon: int = 12) -> DataFrame:
    """Loan-months whose label is settled, that are not already in default, and whose
    horizon ends on or before the panel's latest month (truncated histories would otherwise
    only count when they default).

    ``latest_month`` is a one-row frame with ``_latest_m``, the panel's latest month index;
    cutting the panel to one row per loan-month does not change its set of months, so it is
    read from the month column alone.
    """
    # A scalar subquery: computed once, then compared in the filter of every row.
    latest = latest_month.select("_latest_m").scalar()
    return featured.where((F.col("LABEL_COMPLETE") == 1) & (F.col("IN_DEFAULT") == 0) & (F.col(M) + horizon <= latest))


def default_rate_by_vintage(featured: DataFrame, latest_month: DataFrame, n: int = 12, horizon: int = 12) -> DataFrame:
    """Twelve-month default rate by vintage and worst recent delinquency, over
    :func:`settled_months`."""
    label = f"BEHAVIORAL_DEFAULT_{horizon}M"
    kept = settled_months(featured, latest_month, horizon)
    grouped = kept.groupBy(VINTAGE, f"MAX_DPD_{n}").agg(
        F.count(F.lit(1)).alias("ROWS"), F.count_if(F.col(label) == 1).alias("DEFAULTS")
    )
    return grouped.select(
        VINTAGE,
        F.col(f"MAX_DPD_{n}").cast("int"),
        F.col("ROWS").cast("bigint"),
        F.col("DEFAULTS").cast("bigint"),
        (F.col("DEFAULTS") / F.col("ROWS")).alias("DEFAULT_RATE"),
    )


def vintage_default_curves(featured: DataFrame) -> DataFrame:
    """Cumulative share of each vintage's loans defaulted by each loan age.

    A loan's default age is its smallest age with a default event, in whichever
    vintage's file that row was delivered; it counts in every vintage that reports the
    loan. New defaults are summed cumulatively over the (small) table of ages per
    vintage; ages at which a vintage has no row of its own count but are not listed.
    """
    age = F.col("LOAN_AGE")
    per_loan = featured.groupBy(KEY).agg(
        F.min(F.when(F.col(EVENT) == 1, age)).alias("_age"),
        F.collect_set(F.struct(VINTAGE)).alias("_vintages"),  # a loan is in few files
    )
    members = per_loan.select(F.explode("_vintages").alias("_v"), "_age").select(f"_v.{VINTAGE}", "_age")
    counted = members.groupBy(VINTAGE, F.col("_age").alias("AGE")).agg(F.count(F.lit(1)).alias("_loans"))
    ages = featured.where(age.isNotNull()).select(VINTAGE, age.alias("AGE"), F.lit(0).cast("bigint").alias("_loans")).distinct()
    both = (
        counted.withColumn("_listed", F.lit(False))
        .unionByName(ages.withColumn("_listed", F.lit(True)))
        .groupBy(VINTAGE, "AGE")
        .agg(F.sum("_loans").alias("_loans"), F.max("_listed").alias("_listed"))
    )
    upto = Window.partitionBy(VINTAGE).orderBy(F.asc_nulls_last("AGE")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = (
        both.withColumn("DEFAULTED", F.sum("_loans").over(upto))
        .withColumn("LOANS", F.sum("_loans").over(Window.partitionBy(VINTAGE)))
        .where("_listed")
    )
    return curve.select(
        VINTAGE,
        F.col("AGE").cast("int"),
        F.col("LOANS").cast("bigint"),
        F.col("DEFAULTED").cast("bigint"),
        (F.col("DEFAULTED") / F.col("LOANS")).alias("CUM_DEFAULT_RATE"),
    )


def competing_risk_incidence(featured: DataFrame) -> DataFrame:
    """Share of each vintage defaulted, prepaid and remaining by each loan age.

    Loans still running count as at risk up to their last reported age only, so young
    vintages are not understated. A loan ends at its first default event or prepayment; a
    default of the same age goes first. The estimates run over the table of ages per
    vintage, which is as long as a loan's term.
    """
    age, event = F.col("LOAN_AGE"), F.col(EVENT) == 1
    ends = featured.where(age.isNotNull()).groupBy(VINTAGE, KEY).agg(
        F.min(F.when(event, age)).alias("_default"),
        F.min(F.when(exit_code("ZERO_BALANCE_CODE") == PREPAID_EXIT_CODE, age)).alias("_prepaid"),
        F.max(age).alias("_last"),
    )
    defaulted = F.col("_default") <= F.coalesce("_prepaid", "_default")
    ages = ends.groupBy(VINTAGE, F.coalesce(F.least("_default", "_prepaid"), "_last").cast("int").alias("AGE")).agg(
        F.count(F.lit(1)).alias("_loans"),
        F.count_if(defaulted).alias("DEFAULTS"),
        F.count_if(F.col("_prepaid").isNotNull() & ~F.coalesce(defaulted, F.lit(False))).alias("PREPAYMENTS"),
    )
    by_age = Window.partitionBy(VINTAGE).orderBy("AGE")
    so_far = by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = F.sum("_loans").over(by_age.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    leaving = (F.col("DEFAULTS") + F.col("PREPAYMENTS")) / F.col("AT_RISK")
    curve = ages.withColumn("AT_RISK", at_risk).withColumn("REMAINING", F.product(1 - leaving).over(so_far))
    before = F.coalesce(F.lag("REMAINING").over(by_age), F.lit(1.0))
    return curve.withColumn("_before", before).select(
        VINTAGE, "AGE", "AT_RISK", "DEFAULTS", "PREPAYMENTS", "REMAINING",
        F.sum(F.col("DEFAULTS") / F.col("AT_RISK") * F.col("_before")).over(so_far).alias("CUM_DEFAULT"),
        F.sum(F.col("PREPAYMENTS") / F.col("AT_RISK") * F.col("_before")).over(so_far).alias("CUM_PREPAID"),
    )


def roll_rate_matrix(featured: DataFrame) -> DataFrame:
    """Transitions between delinquency buckets from one calendar month to the next.

    After the cut a loan has one row per month, so the next row in month order
    is the following month exactly when the month index advances by one.
    """
    w = loan_window()
    pairs = featured.select(
        delinquency_bucket(LEVEL).alias("FROM_BUCKET"),
        F.lead(delinquency_bucket(LEVEL)).over(w).alias("TO_BUCKET"),
        (F.lead(F.col(M)).over(w) - F.col(M)).alias("_step"),
    ).where((F.col("_step") == 1) & F.col("FROM_BUCKET").isNotNull() & F.col("TO_BUCKET").isNotNull())
    counts = pairs.groupBy("FROM_BUCKET", "TO_BUCKET").agg(F.count(F.lit(1)).alias("TRANSITIONS"))
    totals = Window.partitionBy("FROM_BUCKET")
    return counts.select(
        "FROM_BUCKET",
        "TO_BUCKET",
        F.col("TRANSITIONS").cast("bigint"),
        (F.col("TRANSITIONS") / F.sum("TRANSITIONS").over(totals)).alias("SHARE"),
    )


def exit_summary(featured: DataFrame, codes: DataFrame) -> DataFrame:
    """Loans and removed balance by vintage and exit code, with its description."""
    exits = featured.withColumn("_code", exit_code("ZERO_BALANCE_CODE")).where(F.col("_code").isNotNull())
    grouped = exits.groupBy(VINTAGE, F.col("_code").alias("ZERO_BALANCE_CODE")).agg(
        F.count_distinct(KEY).alias("LOANS"),
        F.coalesce(F.sum("ZERO_BALANCE_REMOVAL_UPB"), F.lit(0.0)).alias("REMOVAL_UPB"),
    )
    described = codes.select(
        exit_code("ZERO_BALANCE_CODE").alias("ZERO_BALANCE_CODE"), F.col("DESCRIPTION")
    )
    return grouped.join(described, "ZERO_BALANCE_CODE", "left").select(
        VINTAGE,
        "ZERO_BALANCE_CODE",
        "DESCRIPTION",
        F.col("LOANS").cast("bigint"),
        F.col("REMOVAL_UPB").cast("double"),
    )


def portfolio_monthly_summary(featured: DataFrame) -> DataFrame:
    """Per reporting month: loans, outstanding balance, and 30/60/90+ days late."""
    lv = F.col(LEVEL)
    return featured.groupBy(PERIOD).agg(
        F.count(F.lit(1)).cast("bigint").alias("LOANS"),
        F.coalesce(F.sum("CURRENT_ACTUAL_UPB"), F.lit(0.0)).alias("UPB"),
        F.count_if(lv == 1).cast("bigint").alias("DPD30"),
        F.count_if(lv == 2).cast("bigint").alias("DPD60"),
        F.count_if(lv >= 3).cast("bigint").alias("DPD90"),
    )


def balance_rollforward(featured: DataFrame) -> DataFrame:
    """Each reported month's change in total balance, by cause.

    ``CLOSING = OPENING + ENTERED - AMORTISED - PREPAID - DEFAULTED - OTHER_EXITS - MISSING``.
    One window per loan compares neighbouring months; a loan that stops reporting
    counts as missing in the month after its last row.
    """
    w = loan_window()
    balance = F.coalesce("CURRENT_ACTUAL_UPB", F.lit(0.0))
    rows = featured.where(F.col(M).isNotNull()).select(
        M, balance.alias("_now"), exit_text("ZERO_BALANCE_CODE").alias("_code"),
        (F.lag(M).over(w) == F.col(M) - 1).alias("_stays"), F.lag(balance).over(w).alias("_before"),
        (F.lead(M).over(w) == F.col(M) + 1).alias("_goes_on"),
    )
    stays, paid, code = F.coalesce("_stays", F.lit(False)), F.col("_before") - F.col("_now"), F.col("_code")
    causes = {
        "ENTERED": F.when(~stays, F.col("_now")),
        "AMORTISED": F.when(stays & code.isNull(), paid),
        "PREPAID": F.when(stays & (code == PREPAID_EXIT_CODE), paid),
        "DEFAULTED": F.when(stays & code.isin(*DEFAULT_EXIT_CODES), paid),
        "OTHER_EXITS": F.when(stays & ~code.isin(PREPAID_EXIT_CODE, *DEFAULT_EXIT_CODES), paid),
    }
    zero = F.lit(0.0)
    here = F.struct(F.col(M).alias(M), F.col("_now").alias("CLOSING"), *[F.coalesce(v, zero).alias(k) for k, v in causes.items()], zero.alias("MISSING"), F.lit(True).alias("_reported"))
    gone = F.struct((F.col(M) + 1).alias(M), zero.alias("CLOSING"), *[zero.alias(k) for k in causes], F.col("_now").alias("MISSING"), F.lit(False).alias("_reported"))
    parts = F.array_compact(F.array(here, F.when(~F.coalesce("_goes_on", F.lit(False)), gone)))
    months = (
        rows.select(F.explode(parts).alias("p")).select("p.*").groupBy(M)
        .agg(*[F.sum(c).alias(c) for c in ("CLOSING", *causes, "MISSING")], F.max("_reported").alias("_reported"))
        .where("_reported")
    )
    calendar = Window.orderBy(M)  # one row per month
    opening = F.when(F.lag(M).over(calendar) == F.col(M) - 1, F.lag("CLOSING").over(calendar)).otherwise(0.0)
    return months.withColumn("OPENING", opening).select(
        month_from_index(M).alias(PERIOD), "OPENING", *causes, "MISSING", "CLOSING",
        F.try_divide("PREPAID", "OPENING").alias("PREPAYMENT_RATE"),
    )


def missing_score_by_segment(imputed: DataFrame) -> DataFrame:
    """Per vintage and property type: loans, loans that lacked a score, and the
    mean score after imputation."""
    return imputed.groupBy(VINTAGE, "PROPERTY_TYPE").agg(
        F.count(F.lit(1)).cast("bigint").alias("LOANS"),
        F.count_if(F.col("IS_MISSING_CREDIT_SCORE") == 1).cast("bigint").alias("MISSING_SCORES"),
        F.avg("CREDIT_SCORE").alias("MEAN_SCORE"),
    )


def seller_quality_report(loans: DataFrame, defaults: DataFrame) -> DataFrame:
    """Underwriting exceptions per seller, and defaults against those expected.

    ``loans`` holds one record per key with nulls for missing scores, ``defaults`` the
    loans' ``DEFAULT_24M``. A seller is expected to have its vintages' average default
    rates, so sellers of good and bad years compare fairly.
    """
    name = F.upper(F.trim(F.regexp_replace("SELLER_NAME", r"(?U)\s+", " ")))
    exception = F.coalesce(F.col("CREDIT_SCORE") < 620, F.lit(False)) | F.coalesce(F.col("DTI") > 45, F.lit(False))
    known = loans.join(defaults, KEY, "left").select(
        F.coalesce(F.nullif(name, F.lit("")), F.lit("UNKNOWN")).alias("SELLER"), VINTAGE, exception.alias("_exception"), "DEFAULT_24M"
    )
    parts = known.groupBy("SELLER", VINTAGE).agg(
        F.count(F.lit(1)).alias("LOANS"),
        F.count_if("_exception").alias("EXCEPTIONS"),
        F.count("DEFAULT_24M").alias("LABELLED"),
        F.coalesce(F.sum("DEFAULT_24M"), F.lit(0)).alias("DEFAULTS"),
    )
    # One row per seller and vintage; the rate is the vintage's over all sellers.
    vintage = Window.partitionBy(VINTAGE)
    rate = F.try_divide(F.sum("DEFAULTS").over(vintage), F.sum("LABELLED").over(vintage))
    expected = parts.withColumn("_expected", F.coalesce(F.col("LABELLED") * rate, F.lit(0.0)))
    figures = ("LOANS", "EXCEPTIONS", "LABELLED", "DEFAULTS")
    return (
        expected.groupBy("SELLER")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in figures], F.sum("_expected").alias("EXPECTED_DEFAULTS"))
        .withColumn("DEFAULT_INDEX", F.try_divide("DEFAULTS", "EXPECTED_DEFAULTS"))
    )
