"""Exact decimal text of unsigned hex numbers wider than Spark's decimals.

Spark decimals stop at 38 digits while a 256-bit word needs 78.  The
conversion runs as an Arrow-batched pandas UDF on executors; it is a pure
per-value helper with no state.
"""

from __future__ import annotations

import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import Column
from pyspark.sql.types import StringType


def _to_decimal_text(hex_digits: pd.Series) -> pd.Series:
    def one(h):
        if h is None:
            return None
        body = h[2:] if h.startswith(("0x", "0X")) else h
        return str(int(body, 16)) if body else "0"
    return hex_digits.map(one)


@F.pandas_udf(StringType())
def _hex_to_decimal_text(hex_digits: pd.Series) -> pd.Series:
    return _to_decimal_text(hex_digits)


def hex_to_decimal_text(h: Column) -> Column:
    """Unsigned hex (with or without ``0x``) as an exact decimal string."""
    from blockframe.session import ship_package
    ship_package()
    return _hex_to_decimal_text(h)
