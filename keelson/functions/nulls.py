"""NULL markers in text columns.

Text extracts often spell a missing value as an empty string or the word
``null``. ``is_defined`` treats all three as missing; ``nullify`` turns only
the literal word into a real NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_defined(col: str | Column) -> Column:
    """True when the value is not NULL, not '' and not exactly 'null'."""
    c = _c(col)
    return c.isNotNull() & (c != "") & (c != "null")


def nullify(col: str | Column) -> Column:
    """The value, with exactly 'null' replaced by NULL."""
    c = _c(col)
    return F.when(c != "null", c)
