"""Column expressions shared by the operators."""

from dosewise.functions.codes import (
    ACQUISITION_CODES,
    DISPOSITION_CODES,
    INVENTORY_CODES,
    MISC_CODES,
    NDC_OPTIONAL_CODES,
    UNIT_FACTORS,
    VALID_TRANSACTION_CODES,
    inventory_sign,
    ndc_is_valid,
    transaction_class,
    unit_dimension,
    unit_factor,
)
from dosewise.functions.columns import (
    area_key_name,
    area_state,
    correction_number,
    digits_or_null,
    norm_county,
    norm_text,
    parse_mmddyyyy,
    safe_ratio,
    text_to_double,
    utc_date,
)

__all__ = [
    "ACQUISITION_CODES", "DISPOSITION_CODES", "INVENTORY_CODES", "MISC_CODES",
    "NDC_OPTIONAL_CODES", "UNIT_FACTORS", "VALID_TRANSACTION_CODES",
    "area_key_name", "area_state", "correction_number", "digits_or_null",
    "inventory_sign", "ndc_is_valid", "norm_county", "norm_text",
    "parse_mmddyyyy", "safe_ratio", "text_to_double", "transaction_class",
    "unit_dimension", "unit_factor", "utc_date",
]
