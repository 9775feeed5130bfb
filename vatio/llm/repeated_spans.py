"""Removing passages that an earlier document, or an earlier place, already holds.

A text is read as short sentences: it is cut at line ends and after full
stops, question and exclamation marks, and longer sentences also after words
chosen by their hash, so that equal wording is cut alike wherever it stands.
Every run of several consecutive sentences is hashed and sought in the whole
corpus; sentences covered by a run that occurred before are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.arrays import int64, mix, run_hashes, runs, utf8
from vatio.llm.rewrite import remove_parts
from vatio.llm.tasks import map_batches
from vatio.session import reliable_checkpoint

#: A run has at least so many sentences and words.
SENTENCES, WORDS = 3, 20
#: One word in so many ends a sentence early.
CUT = 3


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last byte, hash and number of words of each sentence; spaces between words don't count."""
    word = np.ones(256, np.uint8)
    word[[32, *range(9, 14)]] = 0
    starts, ends, _ = runs(word[data], offsets)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none
    hashes = run_hashes(data, starts, ends)
    closing = np.zeros(256, bool)
    closing[[33, 46, 63]] = True
    last = closing[data[ends - 1]] | (hashes % np.uint64(CUT) == 0)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    last[:-1] |= (breaks[starts[1:]] > breaks[ends[:-1]]) | (np.searchsorted(offsets, starts[1:], side="right") != np.searchsorted(offsets, starts[:-1], side="right"))
    last[-1] = True
    final = np.flatnonzero(last)
    first = np.append(0, final[:-1] + 1)
    place = (np.arange(len(starts)) - np.repeat(first, final - first + 1)).astype(np.uint64)
    total = np.add.reduceat(mix(hashes + place * np.uint64(0x9E3779B97F4A7C15)), first)
    return starts[first], ends[final], total, final - first + 1


def spans(hashes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First sentence, length and hash of the shortest long enough runs of one text, from each sentence and up to each."""
    n = len(hashes)
    before = np.concatenate([[0], np.cumsum(words)])
    end = np.maximum(np.arange(n) + SENTENCES, np.searchsorted(before, before[:-1] + WORDS))
    first = np.flatnonzero(end <= n)
    end = end[first]
    unmet = np.setdiff1d(np.arange(SENTENCES, n + 1), end)
    start = np.minimum(unmet - SENTENCES, np.searchsorted(before, before[unmet] - WORDS, side="right") - 1)
    first, end = np.concatenate([first, start[start >= 0]]), np.concatenate([end, unmet[start >= 0]])
    power = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))])
    inverse = np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64))])
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes * power[:n])])
    return first, end - first, mix((total[end] - total[first]) * inverse[first])


def later_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs that occurred before, of ``span, id, first, last`` rows in that order; only a run's first place is carried along."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        span, ids, first = (batch[c].to_numpy() for c in ("span", "id", "first"))
        new = np.append(held is None or span[0] != held[0], span[1:] != span[:-1])
        at = np.maximum.accumulate(np.where(new, np.arange(len(span)), -1))
        _, held_id, held_first = held or (0, 0, 0)
        home, place = np.where(at < 0, held_id, ids[at]), np.where(at < 0, held_first, first[at])
        held = span[-1], home[-1], place[-1]
        yield batch.select(["id", "first", "last"]).filter(pa.array((ids != home) | (first != place)))


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Overlapping and adjoining ``id, first, last`` rows joined; they come sorted by ``id`` and ``first``."""
    held = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        ids, first, last = (np.concatenate([h, batch[c].to_numpy().astype(np.int64)]) for h, c in zip(held, ("id", "first", "last")))
        if not len(ids):
            continue
        text = np.append(0, np.cumsum(ids[1:] != ids[:-1])) << 32
        reach = np.maximum.accumulate(text + last)
        edge = np.flatnonzero(np.append(True, (text + first)[1:] > reach[:-1] + 1))
        joined = [ids[edge], first[edge], (reach - text)[np.append(edge[1:], len(ids)) - 1]]
        held = [c[-1:] for c in joined]
        yield pa.record_batch([c[:-1] for c in joined], ["id", "first", "last"])
    yield pa.record_batch(held, ["id", "first", "last"])


def repeated_stretches(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, first, last``: stretches of sentences covered by runs that are not their first occurrence in the corpus.

    The first occurrence has the smallest document key, then the earliest sentence.  Rows without a key take no
    part; rows that repeat a key and a text stand for one document.  Every run is shuffled once, and what repeats
    leaves as stretches rather than single sentences.
    """
    def find(batch: pa.RecordBatch) -> pa.Table:
        data, offsets = utf8(batch["text"])
        starts, _, hashes, words = sentences(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        found = [spans(hashes[a:b], words[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        none = [np.zeros(0, np.int64)]
        first, size, _ = (np.concatenate([*x, *none]) for x in (zip(*found) if found else (none, none, none)))
        ids = np.repeat(batch["id"].to_numpy(), [len(x[0]) for x in found])
        span = np.concatenate([*(x[2] for x in found), np.zeros(0, np.uint64)])
        return pa.table({"span": int64(span), "id": ids, "first": first.astype(np.int32), "last": (first + size - 1).astype(np.int32)})

    source = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    runs_found = map_batches(source, find, "span bigint, id bigint, first int, last int")
    later = runs_found.repartition("span").sortWithinPartitions("span", "id", "first").mapInArrow(later_runs, "id bigint, first int, last int")
    return later.repartition("id").sortWithinPartitions("id", "first").mapInArrow(stretches, "id bigint, first bigint, last bigint")


def drop_repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the sentences that ``repeated_stretches`` finds; documents and null texts stay."""
    def keep(value: str, gone: set[int]) -> str:
        data = np.frombuffer(value.encode(), np.uint8)
        starts, ends, _, _ = sentences(data, np.array([0, len(data)]))
        out, at = [], 0
        for part in sorted(gone):
            if part < len(starts):
                out.append(data[at : starts[part]].tobytes())
                at = ends[part]
        rest = b"".join([*out, data[at:].tobytes()]).decode()
        return re.sub(r"\n[ \n]*\n", "\n", re.sub(r"  +", " ", rest)).strip() if gone else rest

    found = reliable_checkpoint(repeated_stretches(docs, key, text))
    return remove_parts(docs, found.select("id", F.explode(F.sequence("first", "last")).alias("part")), keep, key, text)
