"""Column expressions shared by every job."""

from starmart.functions.columns import (
    is_missing,
    nan_to_null,
    truncate_to,
    unsigned_decimal_failure,
)
from starmart.functions.dates import (
    SAS_EPOCH,
    calendar_parts,
    sas_date,
)
from starmart.functions.keys import encode_key, surrogate_key
from starmart.functions.rounding import rounded_mean

__all__ = [
    "SAS_EPOCH",
    "calendar_parts",
    "encode_key",
    "is_missing",
    "nan_to_null",
    "rounded_mean",
    "sas_date",
    "surrogate_key",
    "truncate_to",
    "unsigned_decimal_failure",
]
