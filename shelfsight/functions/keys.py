"""Key cleaning for ids that feeds deliver padded, spaced or zero-filled."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space in the Unicode sense (tabs, no-break spaces, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def canonical_item_id(c: str | Column) -> Column:
    """Item id as the catalog spells it: no surrounding spaces, no leading zeros."""
    c = col_of(c)
    # Most ids are clean: a visible ASCII character at both ends, the first no zero, leaves nothing to remove.
    first, last = F.ascii(c), F.ascii(F.right(c, F.lit(1)))
    clean = first.between(33, 126) & (first != ord("0")) & last.between(33, 126)
    return F.when(clean, c).otherwise(F.regexp_replace(strip_space(c), r"^0+", ""))


def padded_id(c: str | Column, width: int = 15) -> Column:
    """Left-pad with '0' to ``width`` and keep the rightmost ``width`` characters."""
    return F.substring(F.concat(F.lit("0" * width), col_of(c)), -width, width)


def norm_text(c: str | Column) -> Column:
    """Case-folded, space-trimmed text for matching free answers and rule fields."""
    return F.lower(strip_space(c))


def clean_state(c: str | Column) -> Column:
    """Region code trimmed and upper-cased; empty becomes null."""
    s = F.upper(strip_space(c))
    return F.when(s == "", F.lit(None)).otherwise(s)


def nan_to_null(c: str | Column) -> Column:
    """NaN is treated as missing throughout the jobs."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def money(c: str | Column) -> Column:
    """Amount written as money, such as '-$1,234.50', as a decimal; null if it is none."""
    return F.regexp_replace(strip_space(c), "[$,]", "").try_cast("decimal(15,2)")
