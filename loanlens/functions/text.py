"""Text normalisation and identifiers derived from text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim surrounding white space; an empty text becomes null."""
    t = F.trim(col_of(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_blank(c: Column | str) -> Column:
    """True when null, empty or only white space."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == "")


def vintage_from_source(source_file: Column | str) -> Column:
    """Vintage label of a delivered file: the part between the last ``_`` and ``.txt``.

    ``historical_data_2012Q3.txt`` gives ``2012Q3`` and
    ``historical_data_time_suspense.txt`` gives ``suspense``. Names without that
    shape give null.
    """
    s = col_of(source_file)
    return F.when(
        s.rlike(r"_[^_]*\.txt$"), F.regexp_extract(s, r"_([^_]*)\.txt$", 1)
    )


def vintage_order(vintage: Column | str) -> Column:
    """Sortable number ``year * 10 + quarter`` of a ``YYYYQn`` vintage, else null."""
    v = col_of(vintage)
    return F.when(
        v.rlike(r"^[0-9]{4}Q[1-4]$"),
        F.substring(v, 1, 4).cast("int") * 10 + F.substring(v, 6, 1).cast("int"),
    )


def vintage_start(vintage: Column | str) -> Column:
    """Month index of the first month of a ``YYYYQn`` vintage, else null."""
    order = vintage_order(vintage)
    return (F.floor(order / 10) * 12 + (order % 10 - 1) * 3).cast("int")


def id_year(key: Column | str) -> Column:
    """Two-digit origination year embedded in a loan key (characters 2-3)."""
    return F.substring(col_of(key), 2, 2)
