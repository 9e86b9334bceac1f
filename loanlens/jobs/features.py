"""Panel feature, label and portfolio-report jobs over the cut panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.catalog import KEY, ORIGINATION_FIELDS, PERIOD, SOURCE_FILE, VINTAGE
from loanlens.functions.codes import is_reo
from loanlens.functions.months import month_from_index, month_index, parse_month
from loanlens.functions.text import vintage_from_source
from loanlens.jobs import tables
from loanlens.operators import windows as win
from loanlens.operators.dedupe import one_row_per_loan
from loanlens.operators.sentinels import null_numeric_sentinels
from loanlens.plans import behavioral as beh
from loanlens.plans import forecast
from loanlens.plans import origination as loan_plan
from loanlens.plans import paths, reports
from loanlens.sources.typed import cast_fields


def _featured(spark: SparkSession, tables_dir: str, through: str | None = beh.EVENT_COLUMNS_THROUGH) -> DataFrame:
    """The cut, typed panel carrying the columns up to ``through`` (all when None)."""
    return beh.feature_panel(tables.performance(spark, tables_dir), through=through)


def delinquency_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric delinquency level, repossession flag and default event per loan-month."""
    return _featured(spark, tables_dir).select(
        KEY,
        PERIOD,
        F.col(win.LEVEL).cast("int").alias("DPD_LEVEL"),
        is_reo("CURRENT_LOAN_DELINQUENCY_STATUS").cast("int").alias("IS_REO"),
        F.col(win.EVENT).cast("int").alias("DEFAULT_EVENT"),
    )


def max_dpd(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Worst delinquency level over the current and ``n`` previous rows."""
    return _featured(spark, tables_dir).select(KEY, PERIOD, win.max_dpd(n).cast("int").alias(f"MAX_DPD_{n}"))


def delinquency_rates(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Share of trailing rows at least 30 and at least 60 days late."""
    return _featured(spark, tables_dir).select(
        KEY, PERIOD, win.rate_dpd(1, n).alias(f"RATE_DPD1_{n}"), win.rate_dpd(2, n).alias(f"RATE_DPD2_{n}")
    )


def months_since_dpd1(spark: SparkSession, tables_dir: str, n: int = 12) -> DataFrame:
    """Calendar months since the latest late row inside the trailing frame."""
    return _featured(spark, tables_dir).select(KEY, PERIOD, win.months_since_dpd1(n).alias("MOIS_DEPUIS_DPD1"))


def dpd_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in level against three and six reported rows earlier."""
    return _featured(spark, tables_dir).select(
        KEY, PERIOD, win.trend_dpd(3).alias("TREND_DPD_3M"), win.trend_dpd(6).alias("TREND_DPD_6M")
    )


def modification_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the loan has been modified so far, and in how many months."""
    return _featured(spark, tables_dir).select(
        KEY, PERIOD, win.ever(win.modified()).alias("EVER_MODIFIED"), win.running_count(win.modified()).alias("NB_MODIFICATIONS")
    )


def ever_deferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the loan has had a payment deferral up to each month."""
    panel = _featured(spark, tables_dir, "PAYMENT_DEFERRAL_FLAG")
    return panel.select(KEY, PERIOD, win.ever(win.deferred()).alias("EVER_DEFERRED"))


def ever_assistance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the loan has been in a borrower assistance plan up to each month."""
    panel = _featured(spark, tables_dir, "BORROWER_ASSISTANCE_STATUS_CODE")
    return panel.select(KEY, PERIOD, win.ever(win.assisted()).alias("EVER_ASSISTANCE"))


def amortization_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance ratio, scheduled balance and gap to schedule per loan-month."""
    panel = _featured(spark, tables_dir)
    joined = beh.with_loan(panel, beh.loan_terms(tables.origination(spark, tables_dir)))
    return joined.withColumns(beh.amortization_columns()).select(
        KEY, PERIOD, "RATIO_UPB", "UPB_THEORIQUE", "ECART_AMORTISSEMENT"
    )


def _clean_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_plan.clean_origination(tables.origination(spark, tables_dir))


def behavioral_dataset(spark: SparkSession, tables_dir: str, n: int = 12, horizon: int = 12) -> DataFrame:
    """The behavioural modelling table: one row per loan-month with features and label."""
    return beh.behavioral_dataset(tables.performance(spark, tables_dir), _clean_loans(spark, tables_dir), n, horizon)


def feature_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six interaction features crossing loan attributes with behavioural features."""
    return behavioral_dataset(spark, tables_dir).select(KEY, PERIOD, *beh.INTERACTIONS)


def default_label(spark: SparkSession, tables_dir: str, horizon: int = 12) -> DataFrame:
    """Forward default label with in-default and label-completeness flags."""
    cols = win.label_columns(horizon)
    return _featured(spark, tables_dir).select(KEY, PERIOD, *[c.alias(name) for name, c in cols.items()])


def as_of_snapshot(spark: SparkSession, tables_dir: str, as_of: str = "202412", min_history: int = 1) -> DataFrame:
    """Each loan's behavioural features as known at ``as_of``."""
    return beh.as_of_snapshot(
        tables.performance(spark, tables_dir), tables.origination(spark, tables_dir), as_of, min_history
    )


def _labelled(spark: SparkSession, tables_dir: str, n: int = 12, horizon: int = 12) -> DataFrame:
    panel = _featured(spark, tables_dir, through=None)
    return panel.withColumns({f"MAX_DPD_{n}": win.max_dpd(n), **win.label_columns(horizon)})


def _latest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    months = tables.performance(spark, tables_dir).select(month_index(parse_month(PERIOD)).alias("_m"))
    return months.agg(F.max("_m").alias("_latest_m"))


def default_rate_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month default rate by vintage and worst recent delinquency."""
    return reports.default_rate_by_vintage(_labelled(spark, tables_dir), _latest_month(spark, tables_dir))


def default_rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-month default rate of each vintage with a 95% interval from resampled loans."""
    settled = reports.settled_months(_labelled(spark, tables_dir), _latest_month(spark, tables_dir))
    return forecast.default_rate_intervals(settled, "BEHAVIORAL_DEFAULT_12M")


def paths_to_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of warning signs that most often precede a loan's first default."""
    return paths.paths_to_default(_featured(spark, tables_dir, "BORROWER_ASSISTANCE_STATUS_CODE"))


def balance_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance by delinquency bucket, and what is repaid or lost, for the next 24 months."""
    return forecast.balance_forecast(_featured(spark, tables_dir))


def vintage_default_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative default share of each vintage by loan age."""
    return reports.vintage_default_curves(_featured(spark, tables_dir, through=None))


def competing_risk_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each vintage defaulted or prepaid by loan age, running loans counted as long as observed."""
    return reports.competing_risk_incidence(_featured(spark, tables_dir, through=None))


def balance_rollforward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's change in outstanding balance: new loans, amortisation, exits, missing reports."""
    return reports.balance_rollforward(_featured(spark, tables_dir, "ZERO_BALANCE_CODE"))


def seller_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Underwriting exceptions and default index of every seller."""
    records = one_row_per_loan(cast_fields(tables.origination(spark, tables_dir), ORIGINATION_FIELDS))
    loans = null_numeric_sentinels(records).withColumn(VINTAGE, vintage_from_source(SOURCE_FILE))
    return reports.seller_quality_report(loans, beh.early_default(_featured(spark, tables_dir), 24))


def roll_rate_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-month transitions between delinquency buckets."""
    return reports.roll_rate_matrix(_featured(spark, tables_dir))


def exit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans and removed balance by vintage and exit code."""
    return reports.exit_summary(_featured(spark, tables_dir, through=None), tables.exit_codes(spark, tables_dir))


def portfolio_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: active loans, balance and 30/60/90+ day delinquencies."""
    return reports.portfolio_monthly_summary(_featured(spark, tables_dir))


# Expected ranges of the interaction features: (low, high); None is unbounded.
FEATURE_RANGES = {
    "DTI_x_RATE_DPD1": (0, 65),
    "LTV_x_RATIO_UPB": (0, 200),
    "LTV_x_ECART_AMORT": (None, None),
    "CREDIT_SCORE_x_MAX_DPD": (0, 8500),
    "IS_ARM_x_TREND_DPD": (None, None),
    "IS_INVESTOR_x_EVER_MODIFIED": (0, 1),
}


def check_feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of interaction values outside their expected range (warnings only).

    The ARM-trend interaction must be 0 on fixed-rate loans and is free otherwise.
    """
    data = behavioral_dataset(spark, tables_dir)
    aggs = []
    for feature, (low, high) in FEATURE_RANGES.items():
        v = F.col(feature)
        if feature == "IS_ARM_x_TREND_DPD":
            bad = (F.coalesce(F.col("PRODUCT_TYPE"), F.lit("")) != "ARM") & (v != 0)
        else:
            bad = F.lit(False)
            if low is not None:
                bad = bad | (v < low)
            if high is not None:
                bad = bad | (v > high)
        aggs += [F.count(v).alias(f"{feature}__checked"), F.count_if(v.isNotNull() & bad).alias(f"{feature}__out")]
    wide = data.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("FEATURE"),
                    F.col(f"{f}__checked").cast("bigint").alias("CHECKED"),
                    F.col(f"{f}__out").cast("bigint").alias("OUT_OF_RANGE"),
                )
                for f in FEATURE_RANGES
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def check_panel_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in each loan's monthly history and months reported after its exit."""
    panel = _featured(spark, tables_dir).where(F.col(win.M).isNotNull())
    w = win.loan_window()
    marked = panel.select(
        KEY,
        F.col(win.M),
        (F.col(win.M) - F.lag(F.col(win.M)).over(w)).alias("_step"),
        F.min(F.when(F.col("ZERO_BALANCE_CODE").isNotNull(), F.col(win.M))).over(win.whole_history()).alias("_exit_m"),
    )
    month, step = F.col(win.M), F.col("_step")
    gap = F.struct(F.lit("GAP").alias("PROBLEM"), month_from_index(month - step + 1).alias("MONTH"), (step - 1).cast("int").alias("MONTHS"))
    after = F.struct(F.lit("AFTER_EXIT").alias("PROBLEM"), month_from_index(month).alias("MONTH"), F.lit(1).alias("MONTHS"))
    problems = F.array_compact(F.array(F.when(step > 1, gap), F.when(month > F.col("_exit_m"), after)))
    return marked.select(KEY, F.explode(problems).alias("p")).select(KEY, "p.*")
