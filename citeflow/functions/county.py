"""Violation-county normalisation to the five boroughs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw county codes accepted for each borough; exact, case-sensitive matches.
# Every other value, null included, is OTHER.
COUNTY_ALIASES = {
    "MANHATTAN": ("NY", "NYC", "MANHATTAN"),
    "BROOKLYN": ("K", "KINGS"),
    "QUEENS": ("Q", "QUEEN", "QUEENS"),
    "BRONX": ("BX", "BRONX"),
    "RICHMOND": ("R", "RICH", "RC"),
}
OTHER_COUNTY = "OTHER"


def normalize_county(raw: Column, aliases=None, default: str = OTHER_COUNTY) -> Column:
    aliases = COUNTY_ALIASES if aliases is None else aliases
    expr = None
    for borough, codes in aliases.items():
        cond = raw.isin(*codes)
        expr = F.when(cond, F.lit(borough)) if expr is None else expr.when(cond, F.lit(borough))
    return expr.otherwise(F.lit(default))
