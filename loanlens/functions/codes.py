"""Delinquency status, default events and exit codes as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.catalog import (
    DEFAULT_EXIT_CODES,
    DEFAULT_LEVEL,
    REO_LEVEL,
    REO_STATUS,
)
from loanlens.functions.text import col_of


def delinquency_level(status: Column | str, reo_level: int = REO_LEVEL, cap: int | None = None) -> Column:
    """Months behind as an integer: ``RA`` (repossessed) is ``reo_level``, a whole
    number is itself, anything else is null. ``cap`` optionally bounds the level."""
    s = F.trim(col_of(status))
    level = F.when(s == REO_STATUS, F.lit(reo_level)).when(
        s.rlike(r"^[0-9]+$"), s.try_cast("int")
    )
    if cap is not None:
        level = F.when(level.isNotNull(), F.least(level, F.lit(cap)))
    return level


def is_reo(status: Column | str) -> Column:
    """1 when the status says the property was repossessed, else 0."""
    return F.when(F.trim(col_of(status)) == REO_STATUS, 1).otherwise(0)


def exit_text(code: Column | str) -> Column:
    """Zero-balance code as trimmed text, a single digit with a leading zero
    (``"1"`` becomes ``"01"``); blank text stays empty."""
    t = F.trim(col_of(code))
    return F.when(t.rlike("^[0-9]$"), F.lpad(t, 2, "0")).otherwise(t)


def exit_code(code: Column | str) -> Column:
    """:func:`exit_text`, with blank text as null."""
    return F.nullif(exit_text(code), F.lit(""))


def default_event(status: Column | str, code: Column | str) -> Column:
    """1 when the loan is 90+ days late, repossessed, or exits through a credit
    event (third-party sale, short sale or charge-off, REO disposition); else 0."""
    level = delinquency_level(status)
    s = F.trim(col_of(status))
    event = (level >= DEFAULT_LEVEL) | (s == REO_STATUS) | exit_code(code).isin(*DEFAULT_EXIT_CODES)
    return F.when(event, 1).otherwise(0)


def delinquency_bucket(level: Column | str) -> Column:
    """Roll-rate bucket of a level: ``0``..``3`` or ``4+`` (RA included)."""
    lv = col_of(level)
    return (
        F.when(lv.isNull(), F.lit(None).cast("string"))
        .when(lv >= 4, "4+")
        .otherwise(lv.cast("string"))
    )
