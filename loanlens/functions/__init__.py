"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from loanlens.functions.amortization import implied_property_value, safe_divide, scheduled_upb, upb_ratio
from loanlens.functions.codes import (
    default_event,
    delinquency_bucket,
    delinquency_level,
    exit_code,
    exit_text,
    is_reo,
)
from loanlens.functions.months import is_invalid_month, month_from_index, month_index, parse_month
from loanlens.functions.text import clean_text, id_year, is_blank, vintage_from_source, vintage_order

__all__ = [
    "clean_text",
    "default_event",
    "delinquency_bucket",
    "delinquency_level",
    "exit_code",
    "exit_text",
    "id_year",
    "implied_property_value",
    "is_blank",
    "is_invalid_month",
    "is_reo",
    "month_from_index",
    "month_index",
    "parse_month",
    "safe_divide",
    "scheduled_upb",
    "upb_ratio",
    "vintage_from_source",
    "vintage_order",
]
