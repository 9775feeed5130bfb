"""Byte-level BPE over distinct pre-tokens.

Texts are cut into pre-tokens (contractions, letters, numbers, other signs,
each with the space before it, and white space).  A corpus repeats its
pre-tokens, so each distinct one is encoded once per task and the ids of
whole texts are put together from those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import regex

from vatio.llm.arrays import run_hashes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTER, NUMBER, OTHER, BLANK = 1, 2, 3, 4
#: Code points cut and encoded at a time; one longer text is still taken as a whole.
CHARS = 1 << 20
#: Distinct pre-tokens a task remembers before it starts anew, which bounds its memory.
REMEMBERED = 1 << 20


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each code point, as the split pattern sees it."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        for m in regex.finditer(pattern, everything):
            kinds[[ord(c) for c in m[0]]] = kind
    return kinds


def cut(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pre-tokens of texts start; ``codes`` are the code points of all texts.

    Equal to matching ``PATTERN`` again and again within each text.
    """
    n = len(codes)
    if not n:
        return np.zeros(0, np.int64)
    kinds = _kinds()[codes]
    first = np.zeros(n + 1, bool)
    first[offsets] = True
    edge = first.copy()
    edge[1:n] |= kinds[1:] != kinds[:-1]
    # the last blank before a sign leaves its run: a space joins what follows, another blank stands alone
    last = np.flatnonzero((kinds[:-1] == BLANK) & (kinds[1:] != BLANK) & ~first[1:n])
    edge[last] = True
    edge[last[codes[last] == 32] + 1] = False
    # contractions count only where a pre-token starts with the apostrophe
    marks = np.flatnonzero((codes == 39) & edge[:n])
    for i in marks[np.isin(codes[np.minimum(marks + 1, n - 1)], [ord(c) for c in "strvmld"])]:
        end = offsets[np.searchsorted(offsets, i, side="right")]
        tail = "".join(map(chr, codes[i + 1 : min(i + 3, end)]))
        size = 2 if tail[:1] in ("s", "t", "m", "d") and tail else 3 if tail in ("re", "ve", "ll") else 0
        if size:
            edge[i + 1], edge[i + size] = False, True
    return np.flatnonzero(edge[:n])


class Encoder:
    """Ids of whole texts from ``encode``, which gives the ids of each of a list of pre-tokens."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.where = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        new = self.encode(texts)
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        place = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, place, hashes)
        self.where = np.insert(self.where, place, np.arange(len(new)) + len(self.starts) - 1)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in new for i in x), np.uint32, int(lengths.sum()))])

    def _together(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        starts = cut(codes, offsets)
        ends = np.append(starts[1:], len(codes))
        hashes = run_hashes(codes, starts, ends)
        distinct, at, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            self._learn(distinct[new], [joined[a:b] for a, b in zip(starts[at[new]], ends[at[new]])])
        token = self.where[np.searchsorted(self.known, distinct)][back]
        lengths = self.starts[token + 1] - self.starts[token]
        return gather(self.ids, self.starts, token), np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids (unsigned 32-bit) of each text, in order."""
        batch: list[str] = []
        size = 0
        for text in (*texts, None):
            if batch and (text is None or size + len(text) > CHARS):
                ids, offsets = self._together(batch)
                for a, b in zip(offsets[:-1], offsets[1:]):
                    yield ids[a:b]
                batch, size = [], 0
            if text is not None:
                batch.append(text)
                size += len(text)


def gather(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The runs ``values[starts[i]:starts[i + 1]]`` of the chosen i, one after another."""
    lengths = starts[chosen + 1] - starts[chosen]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts[chosen] - ends + lengths, lengths)]
