"""Replacing personal data by surrogates of the same type and format.

Each kind of entity is permuted within the set of strings of its format by a
keyed cipher.  An entity therefore gets the same surrogate in every document,
and two entities never share one; ``surrogate_collisions`` checks that over a
corpus.  Listed given names are exchanged within their gender and script.  Other
names are found by what stands beside them, and a name found once in a document is
replaced wherever it stands there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.names import ALSO_WORDS, FAMILY, GIVEN, NO_NAME, TITLES
from vatio.llm.tasks import map_batches

LISTED_GIVEN, LISTED_FAMILY = ({n for names in groups.values() for n in names} for groups in (GIVEN, FAMILY))
#: Letters and digits that stand for each other.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"]

#: Letters of names stand for others of their kind, so that a made-up name can be spoken.
NAME_LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"]

_word = r"[A-ZÀ-ÖØ-ÞŁŚŠŽČА-ЯЁ][^\W\d_A-ZА-ЯЁ]+"
TITLED = re.compile(rf"\b(?:{TITLES})\.? ({_word})(?: ({_word}))?")
PAIR = re.compile(rf"(?<!\w)({_word}) (?=({_word})\b)")
CAPITALS = re.compile(r"(?<!\w)([A-ZА-ЯЁ]{2,}) (?=([A-ZА-ЯЁ]{2,})(?!\w))")
#: What stands before or after a name that is not listed.
BEFORE = re.compile(r"\b(?:[Mm]y name is|[Nn]ame:|I am|I'm|[Ss]incerely,|[Rr]egards,|[Ss]igned,?|[Cc]ontact|[Aa]uthor:|[Ww]ritten by|[Ii]ch heiße|[Jj]e m'appelle|[Mm]e llamo|[Мм]еня зовут)\s+\Z")
AFTER = re.compile(r",? [<(]?[\w.%+-]{1,64}@")
ARTICLE = re.compile(r"\b(?:the|an?|der|die|das|dem|den|le|la|les|el|los|las)\s\Z", re.I)
EMAIL = re.compile(r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"""
    (?P<secret>(?<![0-9A-Za-z])(?=[0-9a-fA-F]*\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z]))
  | (?P<iban>(?<!\w)[A-Z]{2}\d\d(?:\ ?[A-Z0-9]{4}){2,7}(?:\ ?[A-Z0-9]{1,3})?(?!\w))
  | (?P<address>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w))
  | (?P<phone>(?<![\w.+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3}[ .-]?\d{3,4}(?!\w)|(?<![\w.])\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)|(?<![\w.-])\d{3}-\d{3}-\d{4}(?![\w-]))
  | (?P<number>(?<![\w.-])(?:\d{3}-\d\d-\d{4}|\d(?:[ -]?\d){12,18})(?![\w-]))""", re.X)
DIGITS = re.compile(r"\d\D{0,2}\d\D{0,2}\d")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``."""
    a = isqrt(max(size - 1, 0)) + 1
    b = -(-size // a)

    def draw(step: int, x: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{kind}/{size}/{step}/{x}".encode(), key=key).digest(), "big")

    while True:
        left, right = divmod(value, b)
        for step in range(4):
            left = (left + draw(2 * step, right)) % a
            right = (right + draw(2 * step + 1, left)) % b
        value = left * b + right
        if value < size:
            return value


def same_format(text: str, key: bytes, kind: str, alphabets: list[str] | None = None, like: Callable[[str], object] = lambda _: None) -> str:
    """Another text with letters and digits in the same places, of which ``like`` says the same.

    The permutation is followed until that holds, at the latest where it comes back to the text itself.
    """
    sets = [next((a for a in alphabets or ALPHABETS if c in a), c) for c in text]
    form = "".join(a[0] for a in sets)
    size = 1
    for a in sets:
        size *= len(a)
    wanted, out = like(text), text
    while True:
        number = 0
        for c, a in zip(out, sets):
            number = number * len(a) + a.index(c)
        number = permute(number, size, key, f"{kind}/{form}")
        found = []
        for a in reversed(sets):
            number, digit = divmod(number, len(a))
            found.append(a[digit])
        out = "".join(reversed(found))
        if like(out) == wanted:
            return out


def luhn(text: str) -> bool:
    """Whether the digits pass the check that account numbers carry."""
    digits = [int(c) for c in text if c.isdigit()][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def bank_check(text: str) -> bool:
    """Whether an international account number passes its check."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


class Replacer:
    """Finds entities in texts and gives their surrogates under a key."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()
        self.surrogate = lru_cache(maxsize=100_000)(self._surrogate)

    def _listed(self, name: str, groups: dict[str, list[str]], kind: str) -> str | None:
        for group, names in groups.items():
            if name in names:
                order = [permute(i, len(names), self.key, f"{kind}/{group}") for i in range(len(names))]
                return names[order.index((order[names.index(name)] + 1) % len(names))]  # never the name itself
        return None

    def _surrogate(self, kind: str, text: str) -> str:
        if kind in ("given", "family"):
            if len(text) > 1 and text.isupper():
                return self.surrogate(kind, text.title()).upper()
            groups, listed = (GIVEN, LISTED_GIVEN) if kind == "given" else (FAMILY, LISTED_FAMILY)
            # the end of a name often tells the gender
            return self._listed(text, groups, kind) or same_format(text[:-1], self.key, f"{kind}/{text[-1]}", NAME_LETTERS, lambda x: x + text[-1] in listed) + text[-1]
        if kind == "email":
            person, _, host = text.rpartition("@")
            labels = host.split(".")
            kept = 2 if labels[-2].lower() == "example" else 1
            changed = same_format("\n".join([person, *labels[:-kept]]), self.key, kind).split("\n")
            return f"{changed[0]}@{'.'.join([*changed[1:], *labels[-kept:]])}"
        if kind == "address":
            number = permute(int.from_bytes(bytes(map(int, text.split("."))), "big"), 1 << 32, self.key, kind)
            return ".".join(map(str, number.to_bytes(4, "big")))
        if kind == "secret":
            digits = "0123456789abcdef" if text == text.lower() else "0123456789ABCDEF"
            return same_format(text, self.key, kind, [digits])
        if kind == "iban":
            return text[:2] + same_format(text[2:], self.key, f"{kind}/{text[:2]}", like=lambda x: bank_check(text[:2] + x))
        if kind == "phone" and text[0] == "+":
            code = re.match(r"\+\d{1,3}?(?=\D|\d{9}|$)|\+\d", text)[0]
            return code + same_format(text[len(code) :], self.key, f"{kind}/{code}")
        return same_format(text, self.key, kind, like=luhn if kind == "number" else lambda _: None)

    def _names(self, text: str) -> list[tuple[int, int, str]]:
        """Names by their title, by a listed part or by what stands beside them, and their later mentions alone."""
        found: dict[tuple[int, int], str] = {}
        for m in TITLED.finditer(text):
            if m[1] not in NO_NAME:
                last = 2 if m[2] and m[2] not in NO_NAME and (m[1] in LISTED_GIVEN or m[2] in LISTED_FAMILY) else 1
                found |= {m.span(1): "given", m.span(last): "family"}
        for m in PAIR.finditer(text):
            if m[1] in NO_NAME or m[2] in NO_NAME or m[1] in TITLES.split("|"):
                continue
            if m[1] in LISTED_GIVEN or m[2] in LISTED_FAMILY or BEFORE.search(text[max(0, m.start() - 24) : m.start()]) or AFTER.match(text, m.end(2)):
                found.setdefault(m.span(1), "given")
                found.setdefault(m.span(2), "family")
        for m in CAPITALS.finditer(text):
            if m[1].title() in LISTED_GIVEN and (m[2].title() in LISTED_FAMILY or m[2].title() not in NO_NAME):
                found |= {m.span(1): "given", m.span(2): "family"}
        names = {text[a:b]: kind for (a, b), kind in sorted(found.items(), reverse=True)}
        # a word that also stands there in small letters, or after an article, is a name only where it was found
        alone = [n for n in names if n not in ALSO_WORDS and not re.search(rf"\b{re.escape(n.lower())}\b", text)]
        if alone:
            for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, alone))})\b", text):
                if m.span() not in found and not ARTICLE.search(text[max(0, m.start() - 5) : m.start()]):
                    found[m.span()] = names[m[0]]
        return [(a, b, names[text[a:b]]) for a, b in found]

    def entities(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of each entity, in order and without overlaps."""
        found = self._names(text)
        if "@" in text:
            found += [(*m.span(), "email") for m in EMAIL.finditer(text)]
        if DIGITS.search(text):
            found += [(*m.span(), m.lastgroup) for m in NUMBERS.finditer(text)]
        out, at = [], 0
        for start, end, kind in sorted(found, key=lambda x: (x[0], -x[1])):
            if start >= at:
                out.append((start, end, kind))
                at = end
        return out

    def replace(self, text: str) -> tuple[str, int]:
        found, parts, at = self.entities(text), [], 0
        for start, end, kind in found:
            parts += text[at:start], self.surrogate(kind, text[start:end])
            at = end
        return "".join([*parts, text[at:]]), len(found)


@lru_cache(maxsize=2)
def replacer(key: str) -> Replacer:
    return Replacer(key)


def replace_personal_data(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced`` (a column of that name is replaced).

    Texts without personal data stay as they are; null texts stay null.  Fails if two entities would share a surrogate.
    """
    shared = surrogate_collisions(docs, secret, text).first()
    if shared:
        raise ValueError(f"{shared['n']} entities of kind {shared['kind']} would share a surrogate")
    rest = docs.drop("n_replaced")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)

    place = rest.columns.index(text)

    def replace(batch: pa.RecordBatch) -> pa.Table:
        found = [(None, 0) if t is None else replacer(secret).replace(t) for t in batch[text].to_pylist()]
        table = pa.Table.from_batches([batch]).set_column(place, text, pa.array([x for x, _ in found], pa.string()))
        return table.append_column("n_replaced", pa.array([n for _, n in found], pa.int64()))

    return map_batches(rest, replace, f"{kinds}, n_replaced bigint")


def surrogate_collisions(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """``kind, surrogate, n`` for each surrogate that stands for more than one entity of the corpus: none is expected."""
    def find(batch: pa.RecordBatch) -> pa.Table:
        own = replacer(secret)
        rows = {(kind, t[a:b]) for t in batch["text"].to_pylist() if t for a, b, kind in own.entities(t)}
        return pa.table({"kind": pa.array([k for k, _ in rows], pa.string()), "entity": pa.array([e for _, e in rows], pa.string()), "surrogate": pa.array([own.surrogate(*r) for r in rows], pa.string())})

    found = map_batches(docs.select(F.col(text).alias("text")), find, "kind string, entity string, surrogate string").distinct()
    return found.groupBy("kind", "surrogate").agg(F.count("*").alias("n")).where("n > 1")
