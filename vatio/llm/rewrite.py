"""Removing numbered parts (lines, sentences) from documents."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.components import Sieve
from vatio.llm.tasks import map_batches


def remove_parts(docs: DataFrame, parts: DataFrame, keep: Callable[[str, set[int]], str], key: str, text: str) -> DataFrame:
    """``docs`` with the ``parts(id, part)`` cut out by ``keep(text, parts)``; other columns and texts stay.

    Documents that lose nothing never leave their task; only the others are joined with their parts.
    """
    columns = docs.columns
    own, spread, marked, gone = (free_name(columns, n) for n in ("id", "spread", "touched", "parts"))
    lost = parts.groupBy(F.col("id").alias(own)).agg(F.collect_set("part").alias(gone))
    sieve = Sieve(lost, F.xxhash64(own))
    rows = docs.withColumns({own: F.col(key).cast("bigint"), spread: F.xxhash64(F.col(key).cast("bigint"))})

    def touched(batch: pa.RecordBatch) -> pa.Table:
        passes = sieve.passes(batch[spread].to_numpy())
        return pa.Table.from_batches([batch]).drop_columns([spread]).append_column(marked, pa.array(passes))

    def cut(batch: pa.RecordBatch) -> pa.Table:
        texts = [t if t is None or not p else keep(t, set(p)) for t, p in zip(batch[text].to_pylist(), batch[gone].to_pylist())]
        table = pa.Table.from_batches([batch]).select(columns)
        return table.set_column(columns.index(text), text, pa.array(texts, pa.string()))

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    split = map_batches(rows, touched, f"{kinds}, {own} bigint, {marked} boolean")
    changed = split.where(marked).join(lost, own, "left")
    return split.where(f"not {marked}").select(columns).union(map_batches(changed.select(*columns, gone), cut, kinds))


def free_name(taken: list[str], name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns."""
    known = {c.lower() for c in taken}
    while name in known:
        name = "_" + name
    return name
