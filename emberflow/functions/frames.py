"""Pandas frames handed back to Spark from Python workers.

Spark masks pandas float columns with ``isnull()`` on the way to Arrow,
which turns NaN into null.  Readings use NaN as a real value, so double
columns are passed as Arrow-backed arrays, which Spark takes unchanged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import types as T


def f64(values) -> pd.arrays.ArrowExtensionArray:
    """A double column for an output frame, NaN kept as NaN (None stays null)."""
    if isinstance(values, (list, tuple)) and any(v is None for v in values):
        return pd.arrays.ArrowExtensionArray(pa.array(values, type=pa.float64(), from_pandas=False))
    return pd.arrays.ArrowExtensionArray(pa.array(np.asarray(values, dtype="float64"), type=pa.float64()))


def frame(rows: list[dict] | list[tuple], schema: T.StructType) -> pd.DataFrame:
    """Build an output frame for ``schema`` that keeps NaN, nulls and large longs as they are."""
    if rows and isinstance(rows[0], dict):
        values = [[row[f.name] for row in rows] for f in schema.fields]
    else:
        values = list(zip(*rows)) or [()] * len(schema.fields)
    columns = {}
    for f, column in zip(schema.fields, values):
        if isinstance(f.dataType, T.DoubleType):
            columns[f.name] = f64(column)
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)) and None in column:
            columns[f.name] = pd.array(column, dtype="Int64")
        else:
            columns[f.name] = pd.Series(column, dtype=None if column else object)
    return pd.DataFrame(columns)
