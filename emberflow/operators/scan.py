"""Running (prefix) aggregates per key in arrival order, safe for hot keys.

A running aggregate such as "hottest reading so far" is a prefix scan over
each key's rows ordered by ``seq``.  The direct plan, a window partitioned by
the key, sends every row of a key to one task; when one sensor carries a
third of the feed that task holds a third of the data.

The scan here splits the order column into ranges ("buckets") and works in
two passes that Spark distributes freely:

1. a window partitioned by ``(key, bucket)`` computes the scan *inside* each
   bucket, and the same shuffle yields one summary row per ``(key, bucket)``;
2. an exclusive prefix over the summaries (at most one row per non-empty
   bucket of a key, so small) gives each bucket the carry of everything
   before it; it is joined back on ``(key, bucket)`` and combined.

Each supported aggregate is associative, so the result equals the plain
window's result for any bucketing.  The ranges end at quantiles of the order
column, so each holds about as many rows as the others even if a few values
lie far out.  The summary table is bounded by the number of rows and by
keys x buckets, and AQE decides at run time whether it is small enough to
broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"
DEFAULT_ROWS_PER_BUCKET = 4_000_000
# A scan over all rows (no key) is parallel only across buckets, so it gets
# at least a few buckets per core, none smaller than this many rows.
MIN_ROWS_PER_BUCKET = 20_000


@dataclass(frozen=True)
class Bucketing:
    """Ranges of the order column, each from one of ``bounds`` up to the next."""

    bounds: tuple[float, ...] = ()

    def tag(self, df: DataFrame, order: str, name: str = BUCKET) -> DataFrame:
        """Add each row's range as ``name``; found by a binary search in the JVM.

        Long values are compared as doubles.  Some then fall together, but
        never change places, and only the order of the ranges matters.
        """
        if not self.bounds:
            # Not a constant, which Spark would leave out of the windows' keys and shuffle again.
            return df.withColumn(name, F.expr(f"CAST(`{order}` div {(1 << 63) - 1} AS INT)"))
        tagged = Bucketizer(splits=[-math.inf, *self.bounds, math.inf], inputCol=order, outputCol=name).transform(df)
        return tagged.withColumn(name, F.col(name).cast("int"))


def global_min_buckets(df: DataFrame) -> int:
    """Buckets a scan over all rows should have to keep every core busy."""
    return 4 * df.sparkSession.sparkContext.defaultParallelism


def plan_buckets(df: DataFrame, order: str = "seq",
                 rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, min_buckets: int = 1) -> Bucketing:
    """Choose ranges of ``order`` so that each holds about ``rows_per_bucket`` rows.

    ``min_buckets`` raises the count for scans that need the parallelism, but
    never below ``MIN_ROWS_PER_BUCKET`` rows each.  Counts the rows and, if
    one range isn't enough, reads the order column once more for its
    quantiles; the driver receives one number per range.
    """
    rows = df.agg(F.count(order)).first()[0]
    buckets = max(math.ceil(rows / max(1, rows_per_bucket)), min(min_buckets, math.ceil(rows / MIN_ROWS_PER_BUCKET)))
    if buckets < 2:
        return Bucketing()
    shares = [i / buckets for i in range(1, buckets)]
    found = df.agg(F.percentile_approx(order, shares, 100 * buckets)).first()[0]
    return Bucketing(tuple(sorted({float(value) for value in found})))


class ScanAgg:
    """One running aggregate; subclasses define the three phases.

    ``local`` is the scan inside a bucket; ``summary`` is the bucket's total,
    read off the bucket's last row after the window, so the summaries come
    from the same shuffle as the local scan; ``carry`` is the exclusive
    prefix of summaries over a key's buckets; ``combine`` joins carry and
    local value.
    """

    name: str

    def local(self, w: Window, rn: Column, cnt: Column) -> Column:
        raise NotImplementedError

    def extra(self, w: Window) -> dict[str, Column]:
        """Further window columns the summary needs."""
        return {}

    def summary(self) -> Column:
        raise NotImplementedError

    def summary_agg(self) -> Column | None:
        """The bucket total as a grouped aggregate over raw rows, if it has one.

        Grouped totals are pre-aggregated map-side, so the summary pass
        shuffles only a few rows per map task.
        """
        return None

    def carry(self, wb: Window) -> Column:
        raise NotImplementedError

    def combine(self, carry: Column, local: Column, rn: Column) -> Column:
        raise NotImplementedError


_UNBOUNDED = Window.unboundedPreceding


@dataclass
class RowNumber(ScanAgg):
    """1, 2, 3... per key in order; equal order values get consecutive numbers."""

    name: str

    def local(self, w, rn, cnt):
        return rn

    def summary(self):
        return F.col("_rn")

    def summary_agg(self):
        return F.count(F.lit(1))

    def carry(self, wb):
        return F.sum(F.col(f"_s_{self.name}")).over(wb.rowsBetween(_UNBOUNDED, -1))

    def combine(self, carry, local, rn):
        return (F.coalesce(carry, F.lit(0)) + local).cast("long")


@dataclass
class RunningSum(ScanAgg):
    """Sum of ``col`` so far."""

    name: str
    col: Column

    def local(self, w, rn, cnt):
        return F.sum(self.col).over(w.rowsBetween(_UNBOUNDED, Window.currentRow))

    def summary(self):
        return F.col(f"_l_{self.name}")

    def summary_agg(self):
        return F.sum(self.col)

    def carry(self, wb):
        return F.sum(F.col(f"_s_{self.name}")).over(wb.rowsBetween(_UNBOUNDED, -1))

    def combine(self, carry, local, rn):
        return F.coalesce(carry, F.lit(0)) + local


@dataclass
class RunningMax(ScanAgg):
    """Maximum of ``col`` so far (NaN above numbers; structs field by field).

    ``exclusive=True`` covers only rows with a strictly smaller order value,
    so copies that share an order value share the result.
    """

    name: str
    col: Column
    exclusive: bool = False
    order: str = "seq"

    def local(self, w, rn, cnt):
        frame = (w.rangeBetween(_UNBOUNDED, -1) if self.exclusive
                 else w.rowsBetween(_UNBOUNDED, Window.currentRow))
        return F.max(self.col).over(frame)

    def extra(self, w):
        if not self.exclusive:
            return {}
        return {f"_i_{self.name}": F.max(self.col).over(w.rowsBetween(_UNBOUNDED, Window.currentRow))}

    def summary(self):
        return F.col(f"_i_{self.name}" if self.exclusive else f"_l_{self.name}")

    def summary_agg(self):
        return F.max(self.col)

    def carry(self, wb):
        return F.max(F.col(f"_s_{self.name}")).over(wb.rowsBetween(_UNBOUNDED, -1))

    def combine(self, carry, local, rn):
        return F.greatest(carry, local)


@dataclass
class RunningMin(RunningMax):
    """Minimum of ``col`` so far."""

    def local(self, w, rn, cnt):
        frame = (w.rangeBetween(_UNBOUNDED, -1) if self.exclusive
                 else w.rowsBetween(_UNBOUNDED, Window.currentRow))
        return F.min(self.col).over(frame)

    def extra(self, w):
        if not self.exclusive:
            return {}
        return {f"_i_{self.name}": F.min(self.col).over(w.rowsBetween(_UNBOUNDED, Window.currentRow))}

    def summary_agg(self):
        return F.min(self.col)

    def carry(self, wb):
        return F.min(F.col(f"_s_{self.name}")).over(wb.rowsBetween(_UNBOUNDED, -1))

    def combine(self, carry, local, rn):
        return F.least(carry, local)


@dataclass
class Previous(ScanAgg):
    """Value of ``col`` on the key's previous row in order (null on the first).

    ``order`` must tell apart any rows that aren't copies, ties included.
    """

    name: str
    col: Column
    order: str | Column = "seq"

    def local(self, w, rn, cnt):
        return F.lag(self.col, 1).over(w)

    def summary(self):
        return self.col

    def summary_agg(self):
        # Rows sharing the last order value are identical copies.
        return F.max_by(self.col, self.order)

    def carry(self, wb):
        return F.lag(F.col(f"_s_{self.name}"), 1).over(wb)

    def combine(self, carry, local, rn):
        return F.when(rn == 1, carry).otherwise(local)


@dataclass
class RecentList(ScanAgg):
    """Values of ``col`` on the key's up to ``n`` previous rows, oldest first."""

    name: str
    col: Column
    n: int = 10

    def local(self, w, rn, cnt):
        return F.collect_list(self.col).over(w.rowsBetween(-self.n, -1))

    def summary_of_last(self, back: str) -> Column:
        """The bucket's last n values, from rows numbered backwards."""
        values = F.sort_array(F.collect_list(F.when(F.col(back) <= self.n, F.struct((-F.col(back)).alias("at"), self.col.alias("value")))))
        return F.transform(values, lambda v: v["value"])

    def summary(self):
        # The same from the window's result: the last row's history plus its own value.
        values = F.concat(F.col(f"_l_{self.name}"), F.array(self.col))
        return F.slice(values, F.greatest(F.size(values) - F.lit(self.n) + 1, F.lit(1)), self.n)

    def carry(self, wb):
        # Each earlier non-empty bucket adds at least one value, so the last
        # n buckets always hold the last n values.
        joined = F.flatten(F.collect_list(F.col(f"_s_{self.name}"))
                           .over(wb.rowsBetween(-self.n, -1)))
        return joined

    def combine(self, carry, local, rn):
        # slice(local, 1, 0) is an empty array of the right element type.
        allv = F.concat(F.coalesce(carry, F.slice(local, 1, 0)), local)
        return F.slice(allv, F.greatest(F.size(allv) - F.lit(self.n) + 1, F.lit(1)), self.n)


def keyed_scan(df: DataFrame, keys: list[str], specs: list[ScanAgg],
               order: str = "seq", bucketing: Bucketing | None = None,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
               tiebreak: tuple[str, ...] = ()) -> DataFrame:
    """Add one column per spec: its running value for every row of ``df``.

    ``keys`` may be empty for a scan over all rows (global arrival order).
    ``tiebreak`` orders rows that share an ``order`` value (such as the
    tokens of one line); buckets follow ``order`` alone, so such rows always
    share a bucket.  Exclusive aggregates ignore ``tiebreak``.
    """
    if bucketing is None:
        bucketing = plan_buckets(df, order, rows_per_bucket, global_min_buckets(df) if not keys else 1)
    # Null keys get a value of their own, so that the carries below join by
    # plain equality.  Only that lets Spark keep the rows where the shuffle for
    # the window has put them.
    nullable = {f"_key_{k}": k for k in keys}
    part = [*nullable, "_nulls", BUCKET] if keys else [BUCKET]
    tagged = bucketing.tag(df, order)
    if keys:
        tagged = tagged.withColumns({
            **{name: F.coalesce(k, F.lit("" if dict(df.dtypes)[k] == "string" else 0).cast(df.schema[k].dataType))
               for name, k in nullable.items()},
            "_nulls": sum((F.col(k).isNull().cast("int") * F.lit(1 << at) for at, k in enumerate(keys)), F.lit(0))})
    data = tagged.repartition(*[F.col(c) for c in part])
    w = Window.partitionBy(*part).orderBy(F.col(order), *[F.col(t) for t in tiebreak])
    rn = F.row_number().over(w)
    cnt = F.count(F.lit(1)).over(Window.partitionBy(*part))
    local = data.withColumn("_rn", rn).withColumn("_cnt", cnt)
    for s in specs:
        local = local.withColumn(f"_l_{s.name}", s.local(w, F.col("_rn"), F.col("_cnt")))
        for name, col in s.extra(w).items():
            local = local.withColumn(name, col)

    # One row per (key, bucket) with the bucket's totals: a grouped aggregate
    # over the raw rows where every spec has one (combined map-side), or over
    # the last rows of each bucket, all others being left out before the
    # shuffle; else the bucket's last row after the window.
    aggs = [s.summary_agg() for s in specs]
    if all(a is not None for a in aggs):
        summary = tagged.groupBy(*part).agg(*[a.alias(f"_s_{s.name}") for a, s in zip(aggs, specs)])
    elif all(isinstance(s, RecentList) for s in specs):
        last = Window.partitionBy(*part).orderBy(F.desc(order), *[F.desc(t) for t in tiebreak])
        summary = (tagged.withColumn("_back", F.row_number().over(last))
                   .where(F.col("_back") <= max(s.n for s in specs))
                   .groupBy(*part).agg(*[s.summary_of_last("_back").alias(f"_s_{s.name}") for s in specs]))
    else:
        summary = (local.where(F.col("_rn") == F.col("_cnt"))
                   .select(*part, *[s.summary().alias(f"_s_{s.name}") for s in specs]))
    wb = Window.partitionBy(*part[:-1]).orderBy(F.col(BUCKET))
    carry = summary.select(*part, *[s.carry(wb).alias(f"_c_{s.name}") for s in specs])

    renamed = carry.select(*[F.col(c).alias(f"_k_{c}") for c in part],
                           *[F.col(f"_c_{s.name}") for s in specs])
    cond = [local[c] == renamed[f"_k_{c}"] for c in part]
    out = local.join(renamed, on=cond, how="left").drop(*[f"_k_{c}" for c in part])
    for s in specs:
        out = out.withColumn(s.name, s.combine(F.col(f"_c_{s.name}"), F.col(f"_l_{s.name}"), F.col("_rn")))
    drop = [*part, "_rn", "_cnt"] + [f"_{p}_{s.name}" for s in specs for p in "lci"]
    return out.drop(*drop)
