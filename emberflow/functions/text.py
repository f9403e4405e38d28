"""String expressions with the exact semantics the feeds were written for.

Lines were produced by programs that split with Java's ``String.split`` and
measure length in UTF-16 code units; these helpers reproduce both with
Spark built-ins so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_split(col: Column | str, sep: str) -> Column:
    """Split on a literal one-character separator like ``String.split``.

    Trailing empty tokens are dropped; leading and inner empty tokens stay.
    An empty string gives one empty token; a string made only of separators
    gives none.
    """
    c = F.col(col) if isinstance(col, str) else col
    esc = re.escape(sep)
    stripped = F.rtrim(c, F.lit(sep))
    return (F.when(c == "", F.array(F.lit("")))
             .when(stripped == "", F.array().cast("array<string>"))
             .otherwise(F.split(stripped, esc, -1)))


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count 2."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def java_double_text(col: Column | str) -> Column:
    """A double as text in Java's form: ``20.0``, ``1.0E7``, ``NaN``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
