"""Text normalisation helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNICODE_SPACE = r"(?U)\s+"


def canonical_text(raw: Column) -> Column:
    """Collapse runs of Unicode white space (no-break space included) to one
    space, trim, and upper-case with full Unicode case rules."""
    collapsed = F.regexp_replace(raw, UNICODE_SPACE, " ")
    return F.upper(F.regexp_replace(collapsed, r"^ | $", ""))


def is_blank(raw: Column) -> Column:
    """Non-null text that is empty or only Unicode white space."""
    return raw.isNotNull() & F.regexp_replace(raw, UNICODE_SPACE, "").eqNullSafe("")
