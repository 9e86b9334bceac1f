"""Stage pipeline jobs: typed loads, panel cleaning and repair, the final loan
table, the origination dataset, the joined panel and the stage-file export.

Each stage is written once (Parquet with its lineage columns) and read back, so
later stages start from files instead of recomputing, and a lost executor only
costs the stage it was running.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens.catalog import (
    CLEAN_LOAN_COLUMNS,
    CLEAN_PANEL_COLUMNS,
    KEY,
    PERIOD,
    VINTAGE,
)
from loanlens.functions.codes import exit_text
from loanlens.functions.months import parse_month
from loanlens.jobs import tables
from loanlens.operators.dedupe import one_row_per_loan
from loanlens.operators.profile import null_profile
from loanlens.operators.quality import same_rows
from loanlens.operators.select import columns_with_nulls, rows_missing
from loanlens.plans import history
from loanlens.plans import origination as loan_plan
from loanlens.plans import performance as panel_plan
from loanlens.plans.upsert import StoredPanel, load_new_batches
from loanlens.session import output_path
from loanlens.sources.files import write_parquet, write_stage_csv
from loanlens.sources.quarantine import origination_rules, performance_rules, split_valid
from loanlens.sources.typed import load_origination as typed_loans
from loanlens.sources.typed import load_performance as typed_panel

_PERIOD_TEXT = "_PERIOD_TEXT"


def _checked_write(df: DataFrame, path: str, partition_by=(), sort_within=()) -> DataFrame:
    """Write Parquet, read it back and verify row count, columns and types.

    The files' own schema is compared; partition columns live in folder names.
    """
    back = write_parquet(df, path, partition_by, sort_within)
    check_stored(df, path, partition_by)
    return back


def check_stored(df: DataFrame, path: str, partition_by=()) -> None:
    """Stop if the Parquet table at ``path`` differs from ``df`` in rows, columns or types."""
    stored = df.sparkSession.read.parquet(path)
    expected = {c: t for c, t in df.dtypes if c not in partition_by}
    found = {c: t for c, t in stored.dtypes if c not in partition_by}
    if found != expected or set(stored.columns) != set(df.columns):
        raise RuntimeError(f"{path} has other columns or types than written: {sorted(found.items() ^ expected.items())}")
    rows, wanted = stored.count(), df.count()
    if rows != wanted:
        raise RuntimeError(f"{path} has {rows} rows, expected {wanted}")


def load_origination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed loan records written as Parquet partitioned by vintage, read back and checked."""
    typed = typed_loans(tables.origination(spark, tables_dir))
    return _checked_write(typed, output_path(spark, "loans_typed"), partition_by=(VINTAGE,))


def load_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed panel written as Parquet partitioned by vintage and sorted by loan
    and month within files, read back and checked."""
    typed = typed_panel(tables.performance(spark, tables_dir))
    return _checked_write(
        typed, output_path(spark, "panel_typed"), partition_by=(VINTAGE,), sort_within=(KEY, PERIOD)
    )


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows that cannot be loaded, one record per broken rule.

    Valid rows are loaded unchanged (typed, partitioned by vintage) and the
    quarantine table is written beside them.
    """
    root = output_path(spark, "quarantined_load")
    loans_ok, loans_bad = split_valid(tables.origination(spark, tables_dir), origination_rules(), "origination")
    panel_ok, panel_bad = split_valid(tables.performance(spark, tables_dir), performance_rules(), "performance")
    write_parquet(typed_loans(loans_ok), f"{root}/loan_origination", partition_by=(VINTAGE,))
    write_parquet(typed_panel(panel_ok), f"{root}/loan_performance", partition_by=(VINTAGE,))
    return write_parquet(loans_bad.unionByName(panel_bad), f"{root}/quarantine")


class StageTables:
    """Written stage tables of the cleaning pipeline, with lineage columns."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = output_path(spark, "stages")

    @cached_property
    def clean_loans(self) -> DataFrame:
        """Stage one (v01) as a Parquet stage with its lineage columns."""
        clean = loan_plan.clean_origination(tables.origination(self.spark, self.tables_dir))
        return write_parquet(clean, f"{self.root}/loans_v01")

    @cached_property
    def repairs(self) -> DataFrame:
        """Per panel loan: what the repairs need, and whether they suffice."""
        panel = panel_plan.normalize_panel(tables.performance(self.spark, self.tables_dir))
        return write_parquet(panel_plan.loan_repairs(panel, self.clean_loans), f"{self.root}/loan_repairs")

    @cached_property
    def removed(self) -> DataFrame:
        """Loans that leave both tables."""
        return write_parquet(panel_plan.unrepairable_loans(self.repairs), f"{self.root}/removed_keys")

    @cached_property
    def removal_report(self) -> DataFrame:
        """Figures on the removals."""
        return write_parquet(panel_plan.removal_report(self.repairs, self.clean_loans), f"{self.root}/removal_report")

    def repaired(self) -> DataFrame:
        """Every panel row after repair, with its month also as delivered."""
        delivered = tables.performance(self.spark, self.tables_dir).withColumn(_PERIOD_TEXT, F.col(PERIOD))
        return panel_plan.repair_panel(panel_plan.normalize_panel(delivered), self.repairs)

    @cached_property
    def panel(self) -> DataFrame:
        """Stage two: the clean panel without removed loans, partitioned by vintage."""
        panel = panel_plan.repaired_loans_only(self.repaired()).select(*CLEAN_PANEL_COLUMNS)
        return write_parquet(panel, f"{self.root}/panel_clean", partition_by=(VINTAGE,))

    @cached_property
    def loans(self) -> DataFrame:
        """Stage two: the loan table (v02) without removed loans."""
        return write_parquet(panel_plan.exclude_loans(self.clean_loans, self.removed), f"{self.root}/loans_v02")

    def write_repaired_tables(self) -> None:
        """Write the panel and loan table without removed loans, and the removal figures."""
        for stage in ("panel", "loans", "removed", "removal_report"):
            getattr(self, stage)

    @cached_property
    def final_loans(self) -> DataFrame:
        """Stage three (v03): final loan table as CSV and as checked Parquet."""
        final = _checked_write(loan_plan.finalize_origination(self.loans), f"{self.root}/loans_v03")
        write_stage_csv(final.select(*CLEAN_LOAN_COLUMNS), f"{self.root}/loans_v03_csv")
        return final


def clean_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, repaired panel without unrepairable loans. The repaired loan table, the
    removed keys and the removal figures are written beside it."""
    stages = StageTables(spark, tables_dir)
    stages.write_repaired_tables()
    return stages.panel


def impute_remaining_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining months filled as term minus age; ``IMPUTED`` marks filled rows."""
    repaired = StageTables(spark, tables_dir).repaired()
    return repaired.select(KEY, F.col(_PERIOD_TEXT).alias(PERIOD), "REMAINING_MONTHS_TO_LEGAL_MATURITY", "IMPUTED")


def impute_estimated_ltv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated LTV filled from current balance and implied property value."""
    repaired = StageTables(spark, tables_dir).repaired()
    return repaired.select(KEY, F.col(_PERIOD_TEXT).alias(PERIOD), "PROPERTY_VALUE", "ESTIMATED_LTV")


def drop_unrepairable_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans removed because a month still lacks an estimated LTV after repair;
    they are absent from the written panel and loan stage tables."""
    stages = StageTables(spark, tables_dir)
    stages.write_repaired_tables()
    return stages.removed


def removal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of what the removal of unrepairable loans takes away."""
    return StageTables(spark, tables_dir).removal_report


def gaps_behind_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields missing in the records of loans whose panel rows lack an estimated LTV even
    after repair: what to ask the seller for, so that these loans can stay."""
    stages = StageTables(spark, tables_dir)
    lacking = rows_missing(stages.repaired(), "ESTIMATED_LTV", [KEY])
    records = panel_plan.keep_loans(stages.clean_loans.select(*CLEAN_LOAN_COLUMNS), lacking)
    return columns_with_nulls(null_profile(records, "origination"))


def orphan_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel loans lacking an estimated LTV before and after repair, and how many
    of them have a loan record."""
    repairs = StageTables(spark, tables_dir).repairs
    stage = F.explode(
        F.array(
            F.struct(F.lit("before_repair").alias("STAGE"), F.col("MISSING_ROWS").alias("n")),
            F.struct(F.lit("after_repair").alias("STAGE"), F.col("NULL_ROWS").alias("n")),
        )
    )
    counted = (
        repairs.select("IN_LOANS", stage.alias("s"))
        .where("s.n > 0")
        .groupBy("s.STAGE")
        .agg(F.count(F.lit(1)).alias("LOANS"), F.count_if("IN_LOANS").alias("IN_LOANS"))
    )
    stages = spark.createDataFrame([("before_repair",), ("after_repair",)], "STAGE string")
    return stages.join(counted, "STAGE", "left").select(
        "STAGE",
        F.coalesce(F.col("LOANS"), F.lit(0)).cast("bigint").alias("LOANS"),
        F.coalesce(F.col("IN_LOANS"), F.lit(0)).cast("bigint").alias("IN_LOANS"),
        (F.coalesce(F.col("LOANS"), F.lit(0)) - F.coalesce(F.col("IN_LOANS"), F.lit(0))).cast("bigint").alias("ORPHANS"),
    )


def finalize_origination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final loan table (rural MSA, imputed insurance), written as CSV and Parquet."""
    return StageTables(spark, tables_dir).final_loans.select(*CLEAN_LOAN_COLUMNS)


def origination_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per loan with application-time features, written as Parquet."""
    final = StageTables(spark, tables_dir).final_loans
    return write_parquet(loan_plan.origination_dataset(final), output_path(spark, "origination_dataset"))


def join_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean panel rows with each loan's final static features attached."""
    stages = StageTables(spark, tables_dir)
    panel = stages.panel
    # Written first: Spark splits a large loan's partition only in a join of stored tables.
    loans = write_parquet(one_row_per_loan(stages.final_loans).select(*CLEAN_LOAN_COLUMNS), f"{stages.root}/loans_by_key")
    return panel.join(loans, KEY, "left").select(
        *CLEAN_PANEL_COLUMNS, *[c for c in CLEAN_LOAN_COLUMNS if c != KEY]
    )


def export_stage_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the final loan table and the clean panel as CSV and Parquet, read
    each back and report rows, columns and whether the read-back matches."""
    stages = StageTables(spark, tables_dir)
    exports = {
        "loans": (stages.final_loans.select(*CLEAN_LOAN_COLUMNS), ()),
        "panel": (stages.panel, (VINTAGE,)),
    }
    root = output_path(spark, "export")
    rows = []
    for name, (table, partition_by) in exports.items():
        csv_back = write_stage_csv(table, f"{root}/{name}_csv")
        parquet_back = write_parquet(table, f"{root}/{name}_parquet", partition_by=partition_by)
        for fmt, back in (("csv", csv_back), ("parquet", parquet_back)):
            rows.append((name, fmt, back.count(), len(back.columns), same_rows(table, back)))
    schema = T.StructType(
        [
            T.StructField("TABLE_NAME", T.StringType()),
            T.StructField("FORMAT", T.StringType()),
            T.StructField("ROWS", T.LongType()),
            T.StructField("COLUMNS", T.IntegerType()),
            T.StructField("MATCHES", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def decode_exit_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason each loan left the book: the description of its zero-balance code,
    ``unknown`` for codes that the code table does not list."""
    panel = tables.performance(spark, tables_dir).where(F.col("ZERO_BALANCE_CODE").isNotNull())
    reasons = tables.exit_codes(spark, tables_dir).select(exit_text("ZERO_BALANCE_CODE").alias("CODE"), "DESCRIPTION")
    return panel.withColumn("CODE", exit_text("ZERO_BALANCE_CODE")).join(reasons, "CODE", "left").select(
        KEY,
        F.col(PERIOD).cast("string"),
        "CODE",
        F.coalesce("DESCRIPTION", F.lit("unknown")).alias("REASON"),
        parse_month("ZERO_BALANCE_EFFECTIVE_DATE").alias("EXIT_MONTH"),
    )


def incremental_panel_upsert(spark: SparkSession, tables_dir: str, unit: str = "year") -> DataFrame:
    """Merge the batches of performance deliveries (by delivery year, or ``month``) into
    a stored panel with one current row per loan and month text."""
    deliveries = tables.performance(spark, tables_dir)
    store = StoredPanel(spark, output_path(spark, "panel_store"), deliveries.schema)
    return load_new_batches(store, deliveries, unit).read()


def panel_row_history(spark: SparkSession, tables_dir: str, known_at: str = "2024-12-31") -> DataFrame:
    """Every delivered version of each loan-month with the time it was valid. The panel
    as known at the start of the day ``known_at`` is written beside the history."""
    root = output_path(spark, "panel_history")
    versions = write_parquet(history.row_history(tables.performance(spark, tables_dir)), f"{root}/versions")
    write_parquet(history.as_known_at(versions, F.lit(known_at).cast("timestamp")), f"{root}/known_{known_at}")
    return versions
