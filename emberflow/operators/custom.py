"""Operators that run user code: per-worker maps, keyed folds and window functions.

User callbacks run in Python, so these are the slow path; the named jobs
use built-in expressions wherever Spark has them.  Each operator still lets
Spark partition, shuffle and pre-aggregate the work:

* :func:`partition_map` runs setup and teardown once per task;
* :func:`keyed_fold` streams each key's rows in order through a fold, one
  Arrow batch at a time, so a key's rows are never held in memory at once;
* :func:`window_aggregate` builds partial accumulators map-side and merges
  them after the shuffle, so a hot key sends one accumulator per task;
* :func:`window_apply` hands one window of one key to the function.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberflow.functions.frames import frame
from emberflow.session import ship_package


def partition_map(df: DataFrame, fn: Callable[[Any, pd.DataFrame, int], pd.DataFrame], schema,
                  setup: Callable[[int], Any] = lambda index: None,
                  teardown: Callable[[Any], None] = lambda resource: None) -> DataFrame:
    """Apply ``fn(resource, batch, subtask)`` to every Arrow batch of every partition.

    ``setup(subtask)`` runs once per task before its first batch and
    ``teardown(resource)`` once after its last, also for an empty partition.
    ``subtask`` is the partition index, from 0 to the number of partitions - 1.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subtask = TaskContext.get().partitionId()
        resource = setup(subtask)
        try:
            for batch in batches:
                yield fn(resource, batch, subtask)
        finally:
            teardown(resource)

    ship_package(df.sparkSession)
    return df.mapInPandas(run, schema)


def keyed_fold(df: DataFrame, keys: list[str], order: str, init: Callable[[], Any],
               step: Callable[[Any, dict], tuple[Any, list[dict]]], schema,
               combine: Callable[[Any, Any], Any] | None = None,
               rows_per_bucket: int | None = None) -> DataFrame:
    """Run a user's ordered fold per key: ``step(state, row) -> (state, rows_out)``.

    Without ``combine`` the fold is sequential per key: rows are
    hash-partitioned by ``keys``, sorted by ``(keys, order)`` and streamed
    through the fold one Arrow batch at a time, so a key's rows are never
    held in memory at once but a key is handled by one task.

    With ``combine(a, b)`` -- the state after the rows of ``a`` then those of
    ``b``, where ``b`` was folded from ``init()`` -- the fold is split into
    ranges of ``order`` like the running scans: each (key, range) is folded
    to its end state, the end states are combined in order per key (a small
    table), and every range is folded again from the state carried into it.
    A hot key is then spread over many tasks.
    """
    ship_package(df.sparkSession)
    if combine is None:
        return _sequential_fold(df, keys, order, init, step, schema)
    return _segmented_fold(df, keys, order, init, step, schema, combine, rows_per_bucket)


def _sequential_fold(df, keys, order, init, step, schema) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            out: list[dict] = []
            for row in batch.to_dict("records"):
                k = tuple(row[c] for c in keys)
                if k != current:
                    current, state = k, init()
                state, emitted = step(state, row)
                out.extend(emitted)
            yield frame(out, schema)

    ordered = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, order)
    return ordered.mapInPandas(run, schema)


_SEGMENT = "_segment"
_CARRY = "_carry"
_IS_ROW = "_is_row"


def _segmented_fold(df, keys, order, init, step, schema, combine, rows_per_bucket) -> DataFrame:
    from emberflow.operators.scan import DEFAULT_ROWS_PER_BUCKET, plan_buckets

    bucketing = plan_buckets(df, order, rows_per_bucket or DEFAULT_ROWS_PER_BUCKET)
    part = [*keys, _SEGMENT]
    tagged = bucketing.tag(df, order, _SEGMENT)
    key_fields = [tagged.schema[c] for c in part]
    ends_schema = T.StructType([*key_fields, T.StructField("_state", T.BinaryType())])

    def end_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                k = tuple(row[c] for c in part)
                if k != current:
                    if current is not None:
                        out.append((*current, pickle.dumps(state)))
                    current, state = k, init()
                state, _ = step(state, row)
            yield pd.DataFrame(out, columns=[*part, "_state"])
        if current is not None:
            yield pd.DataFrame([(*current, pickle.dumps(state))], columns=[*part, "_state"])

    ends = (tagged.repartition(*[F.col(c) for c in part]).sortWithinPartitions(*part, order)
            .mapInPandas(end_states, ends_schema))

    carry_schema = T.StructType([*key_fields, T.StructField(_CARRY, T.BinaryType())])

    def carries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Summaries sorted by (keys, segment): the carry into a segment is the
        # combined end state of the key's earlier segments.
        current, acc = None, None
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                k = tuple(row[c] for c in keys)
                if k != current:
                    current, acc = k, None
                if acc is not None:
                    out.append((*k, row[_SEGMENT], pickle.dumps(acc)))
                end = pickle.loads(row["_state"])
                acc = end if acc is None else combine(acc, end)
            yield pd.DataFrame(out, columns=[*part, _CARRY])

    carry = (ends.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*part)
             .mapInPandas(carries, carry_schema))

    # Each carry travels as one extra row at the head of its segment.  Its
    # numbers are 0, not null: pandas would turn a column of longs with nulls
    # into floats.
    data_cols = [c for c in tagged.columns if c not in part]
    rows = tagged.select(*part, *data_cols, F.lit(None).cast("binary").alias(_CARRY), F.lit(1).alias(_IS_ROW))

    def placeholder(column: str):
        kind = tagged.schema[column].dataType
        return F.lit(0 if isinstance(kind, T.NumericType) else None).cast(kind)

    heads = carry.select(*part, *[placeholder(c).alias(c) for c in data_cols],
                         _CARRY, F.lit(0).alias(_IS_ROW))

    user_cols = [*keys, *data_cols]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            out: list[dict] = []
            for row in batch.to_dict("records"):
                k = tuple(row[c] for c in part)
                if k != current:
                    current, state = k, init()
                if row[_IS_ROW] == 0:
                    state = pickle.loads(row[_CARRY])
                    continue
                state, emitted = step(state, {c: row[c] for c in user_cols})
                out.extend(emitted)
            yield frame(out, schema)

    merged = rows.unionByName(heads)
    ordered = merged.repartition(*[F.col(c) for c in part]).sortWithinPartitions(*part, _IS_ROW, order)
    return ordered.mapInPandas(run, schema)


class Aggregate:
    """An incremental aggregate: ``create``, ``add``, ``merge`` and ``result``."""

    def create(self) -> Any:
        raise NotImplementedError

    def add(self, acc: Any, value: Any) -> Any:
        raise NotImplementedError

    def merge(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def result(self, acc: Any) -> Any:
        raise NotImplementedError


def window_aggregate(df: DataFrame, group: list[str], value: str, agg: Aggregate,
                     result_type: T.DataType, name: str = "result", max_groups: int = 100_000) -> DataFrame:
    """Run ``agg`` over each group (for example key and window) of ``df``.

    Each task folds its rows into one accumulator per group (map-side; at
    most ``max_groups`` open accumulators, flushed early beyond that), the
    accumulators travel pickled through the shuffle, and the final step
    merges each group's accumulators in one pass over sorted partials and
    applies ``result``.
    """
    group_fields = [df.schema[c] for c in group]
    partial_schema = T.StructType([*group_fields, T.StructField("_acc", T.BinaryType())])
    out_schema = T.StructType([*group_fields, T.StructField(name, result_type)])

    def flush(accs: dict) -> pd.DataFrame:
        return pd.DataFrame([(*k, pickle.dumps(a)) for k, a in accs.items()], columns=[*group, "_acc"])

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict[tuple, Any] = {}
        for batch in batches:
            keys = zip(*[batch[g].tolist() for g in group])
            for k, v in zip(keys, batch[value].tolist()):
                acc = accs.get(k)
                accs[k] = agg.add(agg.create() if acc is None else acc, v)
            if len(accs) >= max_groups:
                yield flush(accs)
                accs = {}
        if accs:
            yield flush(accs)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple] = []
        current, acc = None, None
        for batch in batches:
            keys = zip(*[batch[g].tolist() for g in group])
            for k, blob in zip(keys, batch["_acc"].tolist()):
                if k != current:
                    if current is not None:
                        out.append((*current, agg.result(acc)))
                    current, acc = k, agg.create()
                acc = agg.merge(acc, pickle.loads(blob))
            if len(out) >= 10_000:
                yield frame(out, out_schema)
                out = []
        if current is not None:
            out.append((*current, agg.result(acc)))
        if out:
            yield frame(out, out_schema)

    ship_package(df.sparkSession)
    partials = df.select(*group, value).mapInPandas(partial, partial_schema)
    return _by_group(partials, group).sortWithinPartitions(*group).mapInPandas(final, out_schema)


def _groups(batches: Iterator[pd.DataFrame], group: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Consecutive groups of rows sorted by ``group``; a group may span batches."""
    held, held_key = [], None

    def joined() -> pd.DataFrame:
        return held[0] if len(held) == 1 else pd.concat(held, ignore_index=True)

    for batch in batches:
        keys = batch[group]
        starts = (keys != keys.shift()).any(axis=1).to_numpy().nonzero()[0].tolist()
        columns = [batch[g].tolist() for g in group]
        for a, b in zip(starts, [*starts[1:], len(batch)]):
            key = tuple(c[a] for c in columns)
            if held and key != held_key:
                yield held_key, joined()
                held = []
            held_key = key
            held.append(batch.iloc[a:b])
    if held:
        yield held_key, joined()


def _by_group(df: DataFrame, group: list[str]) -> DataFrame:
    """Bring the rows of each group together, in as many tasks as a shuffle has.

    Spark would merge small partitions, but Python's time per group does not follow their size.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *[F.col(g) for g in group])


def _per_group(df: DataFrame, group: list[str], fn: Callable[[tuple, pd.DataFrame], Any], schema,
               order: str | None = None) -> DataFrame:
    """Call ``fn(key, rows)`` per group in one pass over hash-partitioned, sorted rows.

    ``fn`` returns a frame or a list of rows.  Groups are cut out of Arrow
    batches in the Python worker, so there is no per-group round trip.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for key, part in _groups(batches, group):
            res = fn(key, part)
            if isinstance(res, pd.DataFrame):
                if out:
                    yield frame(out, schema)
                    out = []
                yield res
            else:
                out.extend(res)
                if len(out) >= 10_000:
                    yield frame(out, schema)
                    out = []
        if out:
            yield frame(out, schema)

    ship_package(df.sparkSession)
    ordered = _by_group(df, group).sortWithinPartitions(*group, *([order] if order else []))
    return ordered.mapInPandas(run, schema)


def window_apply(df: DataFrame, group: list[str], fn: Callable[[tuple, pd.DataFrame], pd.DataFrame],
                 schema, order: str | None = None) -> DataFrame:
    """Call ``fn(key, rows)`` once per group (key and window) with all its rows, sorted by ``order`` if given."""
    return _per_group(df, group, fn, schema, order)
