"""Finding licence notices by how well known wordings help to compress them.

The words around those that speak of licences form blocks.  Each is compressed
alone and with each licence's wordings as a raw dictionary; every licence that
saves bytes is then looked for in the block, and the stretch that resembles a
wording is confirmed by the words that differ.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.licence_texts import NAMES, TEXTS
from vatio.llm.tasks import map_batches

WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
ANCHOR = re.compile(r"licen[cs]|copyright|permission|permitted|redistribut|warrant")
#: Words that a block reaches beyond its first and last anchor, and words on either side of an anchor for short notices.
REACH, NEAR = 80, 8
#: Least bytes that a licence's wordings save, and least likeness of the words.
SAVED, ALIKE = 4, 0.8
#: Words that may stand or lack in a short notice without changing which licence is meant.
PLAIN = set("a an and by either in international is it its licence license of public terms the this to v version".split())


@dataclass(frozen=True)
class Notice:
    """A licence found in the words ``start`` to ``end`` of a text."""

    start: int
    end: int
    licence: str
    saved: int
    likeness: float
    missing: list[str]
    added: list[str]


def words_of(text: str) -> list[str]:
    return [w[:-2] if w[0].isdigit() and w.endswith(".0") else w for w in WORD.findall(text.lower())]


@lru_cache(maxsize=1)
def wordings() -> dict[str, tuple[zstandard.ZstdCompressor, list[list[str]], list[list[str]]]]:
    """Of each licence: a compressor that knows its wordings, the words of its short notices, and of the long ones."""
    out = {}
    for licence, names in NAMES.items():
        short = [words_of(t) for t in (f"SPDX-License-Identifier: {licence}", *(f"licensed under the {name}" for name in names))]
        long = [words_of(t) for t in TEXTS.get(licence, [])]
        known = " ".join(w for wording in [*long[-1:], *short] for w in wording)
        out[licence] = zstandard.ZstdCompressor(9, dict_data=zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)), [w[w[0] == "licensed" :] for w in short], long
    return out


def _blocks(words: list[str]) -> list[tuple[int, int]]:
    """Words around the anchors; blocks that meet are one, however long it gets."""
    out: list[list[int]] = []
    for i, word in enumerate(words):
        if ANCHOR.match(word):
            if out and i - REACH <= out[-1][1]:
                out[-1][1] = i + REACH
            else:
                out.append([max(0, i - REACH), i + REACH])
    return [(a, min(b, len(words))) for a, b in out]


def _short(own: list[str], wording: list[str]) -> list[tuple[int, int, float, list[str], list[str]]]:
    """Where the telling words of a short notice follow each other, whatever plain words lie between."""
    telling = [w for w in wording if w not in PLAIN]
    places = [i for i, w in enumerate(own) if w not in PLAIN]
    out = []
    for n, i in enumerate(places):
        if own[i] == telling[0] and [own[j] for j in places[n : n + len(telling)]] == telling:
            a, b = i, places[n + len(telling) - 1] + 1
            if any(w.startswith("licen") for w in own[max(0, a - 6) : b + 4]):
                there, here = Counter(wording), Counter(own[a:b])
                out.append((a, b, 1.0, list((there - here).elements()), list((here - there).elements())))
    return out


def _long(own: list[str], wording: list[str]) -> list[tuple[int, int, float, list[str], list[str]]]:
    """Stretches that resemble a longer wording: where many of its word pairs lie at about the same distance."""
    pairs, near = defaultdict(list), max(4, len(wording) // 8)
    for i, pair in enumerate(zip(wording, wording[1:])):
        pairs[pair].append(i)
    hits = Counter((i - p) // near for i, pair in enumerate(zip(own, own[1:])) for p in pairs.get(pair, ()))
    starts = [d for d in hits if hits[d] + hits[d + 1] + hits[d + 2] >= len(wording) * 0.4]
    out = []
    for d in starts:
        low = max(0, (d - 1) * near)
        part = own[low : (d + 4) * near + len(wording)]
        same = [m for m in SequenceMatcher(None, wording, part, autojunk=False).get_matching_blocks() if m.size]
        while len(same) > 1 and same[0].size < same[1].b - same[0].b - same[0].size:
            same.pop(0)
        while len(same) > 1 and same[-1].size < same[-1].b - same[-2].b - same[-2].size:
            same.pop()
        a, b = same[0].b, same[-1].b + same[-1].size
        kept, held = ({i for m in same for i in range(at(m), at(m) + m.size)} for at in (lambda m: m.a, lambda m: m.b))
        missing = [w for i, w in enumerate(wording) if i not in kept]
        likeness = 2 * len(kept) / (len(wording) + b - a)
        if likeness >= ALIKE and not any(w[0].isdigit() and len(w) < 4 and w not in part[a:b] for w in missing):
            out.append((low + a, low + b, likeness, missing, [w for i, w in enumerate(part[a:b], a) if i not in held]))
    return out


def notices(text: str) -> list[Notice]:
    """The licence notices of a text in order; where several resemble a stretch, the one that explains most words."""
    words, found = words_of(text), []
    anchors = [i for i, word in enumerate(words) if ANCHOR.match(word)]
    sides = [side for i in anchors for side in ((max(0, i - NEAR // 2), i + 1), (i, i + NEAR))]
    for low, high, look in [(*b, _short) for b in sides] + [(*b, _long) for b in _blocks(words)]:
        data = " ".join(words[low:high]).encode()
        low = max(0, low - NEAR)
        own = words[low : high + NEAR]
        alone = len(zstandard.ZstdCompressor(9).compress(data))
        for licence, (compressor, short, long) in wordings().items():
            saved = alone - len(compressor.compress(data))
            if saved >= SAVED:
                for wording in short if look is _short else long:
                    found += [Notice(low + a, low + b, licence, saved, likeness, *rest) for a, b, likeness, *rest in look(own, wording)]
    chosen: list[Notice] = []
    for x in sorted(found, key=lambda x: (-(x.end - x.start - len(x.added)) * x.likeness**2, -x.saved, x.licence, x.start)):
        if all(x.end <= y.start or x.start >= y.end for y in chosen):
            chosen.append(x)
    return sorted(chosen, key=lambda x: x.start)


def licence_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence notice in the texts: its line (from 0), licence, bytes saved, likeness and differing words.

    Notices are found anywhere in a text, however long, and may go over several lines.  Null and empty texts have
    none; rows that repeat are each searched.
    """
    def find(batch: pa.RecordBatch) -> pa.Table:
        rows = []
        for i, value in enumerate(batch["text"].to_pylist()):
            found = notices(value)
            if found:
                starts = [m.start() for m in WORD.finditer(value.lower())]
                rows += [(i, value.lower().count("\n", 0, starts[x.start]), x.licence, x.saved, x.likeness, x.missing, x.added) for x in found]
        columns = list(zip(*rows)) or [[]] * 7
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string())]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        return pa.table([batch["key"].take(arrays[0]), *arrays[1:]], ["key", "line", "licence", "saved", "likeness", "missing", "added"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = rows.where(F.col("text").rlike("(?i)licen[cs]|copyright|permission|permitted|redistribut"))
    kind = docs.schema[key].dataType.simpleString()
    return map_batches(rows, find, f"key {kind}, line int, licence string, saved bigint, likeness double, missing array<string>, added array<string>").withColumnRenamed("key", key)
