"""Verdicts on pages by their address alone.

Rules for hosts and paths come first.  Where none fits, the address is judged
by its words: run-together names are split into the most probable sequence of
words (a Viterbi search under word frequencies counted in all pages), and a
multinomial naive Bayes model scores the words of host and path.  The model learns
from the pages themselves: hosts that name an unwanted topic are its examples of
what to block, all others of what to allow.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.llm.tasks import map_batches
from vatio.session import reliable_checkpoint

#: Words whose place in a host marks unwanted topics: gambling, adult content, drugs, spam, fraud, advertising.
TOPICS = (
    "casino", "poker", "roulette", "jackpot", "betting", "bets", "gambling", "slots", "lottery",
    "adult", "porn", "xxx", "sex", "nude", "escort", "hentai", "camgirls",
    "pills", "viagra", "cialis", "pharmacy", "steroids",
    "spam", "phishing", "malware", "warez", "cracked", "keygen", "torrent", "payday",
    "ads", "adserver", "adservice", "banners", "popups", "clickbait", "doubleclick",
)
#: The longest word, and letters of an unbroken run that are split together (more than a host's longest part).
WORD, RUN = 24, 64
#: A topic word is at least so frequent among all words.
RARE = 1e-6
#: How many words a class is smoothed with, in the proportions of all words.
SMOOTH = 100
#: Words in more than one of so many addresses are looked up without a shuffle; there can't be many.
COMMON = 1000


def address(url: str) -> tuple[Column, Column]:
    """Host in lower case and path of an address; empty where it has no ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict.

    A rule such as ``example.org/es/`` fits its host and all hosts below it, if the path starts like its own.
    """
    rule = F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        host, slash, path = name.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        rule = F.when(fits, name).otherwise(rule)
    verdict = F.lit(None).cast("string")
    for name, result in rules.items():
        verdict = F.when(rule == name, result).otherwise(verdict)
    return rule, verdict


def word_counts(html: DataFrame, hosts: DataFrame) -> DataFrame:
    """``word, uses`` in the visible texts of all pages, and between the hyphens of their hosts."""
    text = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = html.select(F.explode(F.split(F.lower(text), r"[^\p{L}]+")).alias("word"))
    spelled = hosts.select(F.explode(F.regexp_extract_all("host", F.lit(r"\p{L}+(?=-)|(?<=-)\p{L}+"), F.lit(0))).alias("word"))
    return words.union(spelled).where(F.length("word").between(1, WORD)).groupBy("word").agg(F.count("*").alias("uses"))


def split_name(name: str, known: dict[str, float], total: float) -> list[str]:
    """The most probable words of a run of letters; ``known`` has the uses of its words among ``total``."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - WORD), end):
            uses = known.get(name[start:end])
            # an unknown piece is as improbable as its letters are many
            chance = math.log(uses / total) if uses else math.log(10 / total) - (end - start) * math.log(10)
            options.append((best[start][0] + chance, start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented(names: DataFrame, counts: DataFrame, topics: tuple[str, ...]) -> DataFrame:
    """``names(name)`` with their ``words``."""
    total = float(counts.agg(F.coalesce(F.sum("uses"), F.lit(1))).first()[0])
    seeds = names.sparkSession.createDataFrame([(t, max(1.0, RARE * total)) for t in topics], "word string, uses double")
    counts = counts.select("word", F.col("uses").cast("double")).union(seeds).groupBy("word").agg(F.max("uses").alias("uses"))
    starts = F.sequence(F.lit(1), F.length("name"))
    lengths = F.sequence(F.lit(1), F.lit(WORD))
    pieces = F.flatten(F.transform(starts, lambda i: F.transform(lengths, lambda n: F.substring(F.col("name"), i, n))))
    known = names.select("name", F.explode(F.array_distinct(pieces)).alias("word")).join(counts, "word")
    known = known.groupBy("name").agg(F.collect_list(F.struct("word", "uses")).alias("known"))

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = zip(batch["name"].to_pylist(), batch["known"].to_pylist())
        words = [split_name(name, {k["word"]: k["uses"] for k in known or ()}, total) for name, known in rows]
        return pa.record_batch([batch["name"], pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    return map_batches(names.join(known, "name", "left").select("name", "known"), split, "name string, words array<string>")


def look_up(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``table(key, rows, ...)`` on the key, where the most common keys need no shuffle.

    ``rows`` of the table counts a key's rows among ``total``, so that only a bounded number can be common.
    """
    common = F.col("rows") * COMMON > total
    frequent = F.broadcast(table.where(common).drop("rows"))
    rare = rows.join(F.broadcast(table.where(common).select(key)), key, "left_anti")
    found = rows.join(frequent, key)
    return found.unionByName(rare.join(table.where(~common).drop("rows"), key))


def judge(pages: DataFrame, rules: dict[str, str], topics: tuple[str, ...] = TOPICS, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``host``, ``path``, the fitting ``rule``, the ``score`` of the words and the ``verdict`` for every page.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  Without a rule, a page is blocked if its score is above
    zero: the logarithm of the odds that its words belong to a blocked address.  Rows that repeat or lack a key are
    judged each on its own; addresses that are null or have no words get the odds of the average page.
    """
    host, path = address(url)
    pages = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"), F.col(html).alias("html"))
    urls = reliable_checkpoint(pages.select(F.monotonically_increasing_id().alias("row"), "key", "host", "path"))
    runs = lambda c: F.regexp_extract_all(F.lower(c), F.lit(r"\p{L}{1,%d}" % RUN), F.lit(0))
    in_host = urls.select("row", F.explode(runs("host")).alias("name"), F.lit(True).alias("in_host"))
    in_path = urls.select("row", F.explode(runs("path")).alias("name"), F.lit(False).alias("in_host"))
    used = in_host.union(in_path)
    names = reliable_checkpoint(used.groupBy("name").agg(F.count("*").alias("rows")))
    words = segmented(names.select("name"), reliable_checkpoint(word_counts(pages, urls)), topics)
    names = reliable_checkpoint(names.join(words, "name"))
    total = names.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    named = F.max(F.col("in_host") & F.arrays_overlap("words", F.array(*[F.lit(t) for t in topics]))).alias("unwanted")
    known = look_up(used, names, "name", total).groupBy("row").agg(named, F.flatten(F.collect_list("words")).alias("words"))
    known = reliable_checkpoint(known)
    tokens = known.select("row", "unwanted", F.explode("words").alias("word"))
    counts = reliable_checkpoint(tokens.groupBy("word").agg(F.count("*").alias("rows"), F.count_if("unwanted").alias("bad")))
    seen = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    examples = known.agg(F.count("*").alias("all"), F.count_if("unwanted").alias("bad")).first()
    usual = SMOOTH * F.col("rows") / F.lit(max(1, seen["rows"]))
    bad = (F.col("bad") + usual) / F.lit(seen["bad"] + SMOOTH)
    good = (F.col("rows") - F.col("bad") + usual) / F.lit(seen["rows"] - seen["bad"] + SMOOTH)
    weights = counts.select("word", "rows", F.log(bad / good).alias("weight"))
    prior = math.log((examples["bad"] + 1) / (examples["all"] - examples["bad"] + 1))

    scores = look_up(tokens.select("row", "word"), weights, "word", seen["rows"]).groupBy("row").agg(F.sum("weight").alias("weight"))
    rule, verdict = fitting_rule(rules)
    score = F.coalesce("weight", F.lit(0.0)) + F.lit(prior)
    judged = urls.join(scores, "row", "left").withColumns({"rule": rule, "score": score, "known": verdict})
    own = F.when(F.col("score") > 0, "block").otherwise("allow")
    return judged.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("known", own).alias("verdict"), "score")
