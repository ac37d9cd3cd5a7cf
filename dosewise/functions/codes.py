"""Code lists of the shipment registry and expressions over them.

The lists are short and fixed, so they are inlined into expressions
(``isin`` / ``CASE``) instead of being joined as tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction codes by class, as the registry's field guide lists them.
INVENTORY_CODES = ["1", "3", "4", "5", "8"]
ACQUISITION_CODES = ["P", "R", "V", "G", "W", "M", "L", "J"]
DISPOSITION_CODES = ["S", "Y", "T", "Z", "N", "U", "Q", "K"]
MISC_CODES = ["7", "F", "X"]
VALID_TRANSACTION_CODES = (INVENTORY_CODES + ACQUISITION_CODES
                           + DISPOSITION_CODES + MISC_CODES)

# Transaction codes whose records may leave the drug code (NDC) empty.
NDC_OPTIONAL_CODES = ["7", "8", "F"]

# Unit codes: (dimension, factor to grams, litres or packages).
UNIT_FACTORS = {
    "1": ("mass_g", 1e-6),      # micrograms
    "2": ("mass_g", 1e-3),      # milligrams
    "3": ("mass_g", 1.0),       # grams
    "4": ("mass_g", 1000.0),    # kilograms
    "5": ("volume_l", 1e-3),    # millilitres
    "6": ("volume_l", 1.0),     # litres
    "D": ("packages", 12.0),    # dozens of packages
    "K": ("packages", 1000.0),  # thousands of packages
}

# Eleven characters: labeler (5 digits), product (4 digits), package
# (2 digits, or ** for bulk).
NDC_PATTERN = r"^[0-9]{9}([0-9]{2}|\*\*)$"


def transaction_class(code: Column) -> Column:
    """INVENTORY, ACQUISITION, DISPOSITION, MISCELLANEOUS or UNKNOWN."""
    return (F.when(code.isin(INVENTORY_CODES), "INVENTORY")
            .when(code.isin(ACQUISITION_CODES), "ACQUISITION")
            .when(code.isin(DISPOSITION_CODES), "DISPOSITION")
            .when(code.isin(MISC_CODES), "MISCELLANEOUS")
            .otherwise("UNKNOWN"))


def inventory_sign(code: Column) -> Column:
    """+1 for acquisitions, -1 for dispositions, 0 otherwise."""
    return (F.when(code.isin(ACQUISITION_CODES), 1)
            .when(code.isin(DISPOSITION_CODES), -1).otherwise(0))


def ndc_is_valid(ndc: Column) -> Column:
    """True when the trimmed code has the 5-4-2 layout; null for null."""
    return ndc.rlike(NDC_PATTERN)


def unit_dimension(unit: Column) -> Column:
    """Dimension of a trimmed, upper-cased unit code."""
    expr = F.when(unit.isNull() | (unit == ""), "unspecified")
    for code, (dim, _) in UNIT_FACTORS.items():
        expr = expr.when(unit == code, dim)
    return expr.otherwise("unknown")


def unit_factor(unit: Column) -> Column:
    """Factor that converts a quantity in ``unit`` to its dimension's unit."""
    expr = F.when(unit.isNull(), F.lit(1.0))
    for code, (_, factor) in UNIT_FACTORS.items():
        expr = expr.when(unit == code, F.lit(factor))
    return expr.otherwise(F.lit(1.0))
