"""Corpus operators on small invented rows, against brute force, round trips and hand-worked cases."""

import itertools
import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vatio.llm import byte_bpe, fingerprints, fuzzy_lines, near_duplicates, packing, quality, repeated_spans, surrogates, tasks, vectors
from vatio.llm.components import connected_components

DOC = "doc_id bigint, text string, extra string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = [a + b for a, b in itertools.product("ba ko mi su te la ro ni".split(), repeat=2)]


def text(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOC)


def edited(seed, places):
    words = text(seed).split()
    for i in places:
        words[i] = "other"
    return " ".join(words)


def test_near_duplicates_match_brute_force(spark):
    texts = [None, "", "Ba ko", "ba KO", *(edited(s % 6, range(0, s // 6)) for s in range(24)), text(1), text(1)]
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(frame(spark, texts), 4, 80).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, j in itertools.combinations(label.copy() and range(len(texts)), 2):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                label[i] = label[j] = min(label[i], label[j])
    assert [got[i]["component_id"] for i in range(len(texts))] == label
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates.near_duplicates(frame(spark, []), 4, 80).count() == 0


def test_tokens_round_trip(spark):
    texts = ["", "It's  we're 'tis\n\n x", "日本語 ñandú\x00", "a" * 3000, " " * 500]
    coder = byte_bpe.ByteBpe(RANKS)
    import tiktoken

    from vatio.llm.pretokens import PATTERN

    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(RANKS))}, special_tokens={})
    for value, ids in zip(texts, coder.encode(texts)):
        assert ids.tolist() == own.encode_ordinary(value)
        assert coder.decode(ids) == value.encode()
    assert [r["n_tokens"] for r in byte_bpe.encode_texts(frame(spark, [None, ""]), RANKS).collect()] == [0, 0]


def test_packing_is_gapless_and_tight():
    lengths = np.random.default_rng(0).integers(1, 101, 2000)
    sequence, offset = packing.best_two_fit(lengths, 100)
    for s in range(sequence.max() + 1):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert offset[own].tolist() == [0, *np.cumsum(lengths[own])[:-1]] and lengths[own].sum() <= 100
    room = []  # best-fit decreasing: the longest first, each where it leaves the least
    for length in sorted(lengths.tolist(), reverse=True):
        at = min((i for i, r in enumerate(room) if r >= length), key=room.__getitem__, default=None)
        if at is None:
            room.append(100 - length)
        else:
            room[at] -= length
    assert sequence.max() + 1 <= len(room)


def test_long_documents_are_packed_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 50)
    docs = frame(spark, [text(i, 900) for i in range(20)] + [None, ""])
    rows = packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), size=16).toPandas()
    assert (rows.sequence_id // 2**32).nunique() > 10 and set(rows.doc_id) == set(range(22))
    assert (rows.groupby("sequence_id").length.sum() <= 16).all()
    assert (rows.groupby("doc_id").length.sum() == rows.groupby("doc_id").apply(lambda r: (r.start + r.length).max())).all()


def test_similar_lines_are_kept_once(spark):
    line = text(3, 30)
    docs = frame(spark, [f"{line}\nfirst one", None, "", f"second one\n{line}x", f"{line}\n\nthird one"])
    got = {r["doc_id"]: r["text"] for r in fuzzy_lines.drop_repeated_lines(docs).collect()}
    assert got == {0: f"{line}\nfirst one", 1: None, 2: "", 3: "second one", 4: "\nthird one"}


def test_short_lines_with_one_changed_letter_are_kept_once(spark):
    draw = random.Random(2)
    found = ["".join(draw.choices(letters, k=60)) for letters in ("abcdefghijklmnopqrstuvwxyz ", "абвгдежзийклмнопрстуфхцчшщ") for _ in range(20)]
    docs = frame(spark, ["\n".join(found), "\n".join(f"{line[:30]}X{line[31:]}" for line in found)])
    assert {r["id"]: r["n"] for r in fuzzy_lines.repeated_lines(docs).groupBy("id").agg(F.count("*").alias("n")).collect()} == {1: 40}


def test_repeated_passages_go_and_clean_texts_stay(spark):
    passage = text(5, 80)
    docs = frame(spark, [f"{text(6)}. {passage}. {text(7)}.", text(8), None, f"{text(9)}. {passage}. {text(10)}."])
    got = {r["doc_id"]: r["text"] for r in repeated_spans.drop_repeated_spans(docs).collect()}
    assert got[0] == f"{text(6)}. {passage}. {text(7)}." and got[1] == text(8) and got[2] is None
    assert " ".join(passage.split()[25:55]) not in got[3] and got[3].startswith(text(9)[:100]) and got[3].endswith(text(10)[-100:] + ".")


def test_repeated_passages_go_from_within_sentences(spark):
    draw = random.Random(4)

    def some(n):
        return [f"w{draw.randrange(10**6)}" for _ in range(n)]

    passages = [some(draw.randint(50, 60)) for _ in range(300)]
    docs = frame(spark, [" ".join(some(40) + passage + some(40)) for _ in range(2) for passage in passages])
    got = {r["doc_id"]: len(r["text"].split()) - 80 for r in repeated_spans.drop_repeated_spans(docs).collect()}
    stay = [got[300 + i] for i in range(300)]
    assert all(got[i] == len(p) for i, p in enumerate(passages))
    assert min(stay) >= 0 and max(stay) < 30 and sum(stay) < 8 * 300


def test_surrogates_keep_format_and_identity():
    # invented personal data
    own = surrogates.Replacer("test")
    value = "Anna Schmidt, anna.s@mail.example.com, +1 (017) 555-7713, 4539 1488 0343 6467, 10.2.33.4; Frau Schmidt"
    changed, n = own.replace(value)
    assert n == 7 and own.replace(value) == (changed, n)
    person, mail, phone, card, rest = changed.split(", ")
    assert person.split()[0] in surrogates.GIVEN["female latin"] and rest.endswith(f"Frau {person.split()[1]}")
    assert mail.endswith(".example.com") and phone.startswith("+1 (") and surrogates.luhn(card)
    assert sorted(surrogates.permute(i, 50, b"k", "x") for i in range(50)) == list(range(50))
    assert own.replace("no personal data in 2026") == ("no personal data in 2026", 0)


def test_names_are_replaced_in_all_their_mentions(spark):
    # invented people
    own = surrogates.Replacer("test")
    changed, n = own.replace("John Smith met Peter Novak. Peter Novak said no, so Smith left. Novak and Anna Petrova stayed; Petrova slept.")
    assert n == 11 and not any(x in changed.replace(".", "").split() for x in "John Smith Peter Novak Anna Petrova".split())
    words = changed.replace(".", "").replace(";", "").split()
    assert words[1] == words[10] and words[3:5] == words[5:7] and words[4] == words[12]
    assert own.replace("Dear Sir, The White House said no.")[1] == 0


@pytest.mark.parametrize("value", [
    "United Nations said no. The United team met the Nations cup.", "Prime Minister said so.", "Dear Customer Service, thank you.", "Contact Customer Support in May 2019.",
])
def test_words_that_are_no_names_stay(value):
    assert surrogates.Replacer("test").replace(value) == (value, 0)


def test_names_are_found_without_hints_and_only_where_they_are_names():
    # invented people
    own = surrogates.Replacer("test")
    for value in ("Peter Novak is here", "Priya Sharma came", "MARIA GARCIA signed"):
        changed, n = own.replace(value)
        assert n == 2 and changed.split()[2:] == value.split()[2:] and not set(changed.split()[:2]) & set(value.split()[:2])
    assert own.replace("MARIA GARCIA")[0] == own.replace("Maria Garcia")[0].upper()
    changed, n = own.replace("Mrs May spoke in May 2019.")
    assert n == 1 and changed.startswith("Mrs ") and changed.endswith(" spoke in May 2019.") and "Mrs May" not in changed
    unlisted = [f"Frau {a}{b}{c}a" for a in "BDGKL" for b in "aeiou" for c in "lmnrst"]
    changed = [own.replace(x)[0] for x in unlisted]
    assert len(set(changed)) == len(unlisted) and all(x.endswith("a") and x[6] in "aeiou" for x in changed)


def test_shared_surrogates_are_refused(spark, monkeypatch):
    # invented people
    docs = frame(spark, ["Anna Schmidt", "Frau Weber", None])
    assert not surrogates.surrogate_collisions(docs, "test").count()
    assert surrogates.replace_personal_data(docs, "test").agg({"n_replaced": "sum"}).first()[0] == 3
    shared = spark.createDataFrame([("family", "Weber", 2)], "kind string, surrogate string, n bigint")
    monkeypatch.setattr(surrogates, "surrogate_collisions", lambda *_: shared)
    with pytest.raises(ValueError, match="share a surrogate"):
        surrogates.replace_personal_data(docs, "test")


def test_fingerprints_see_the_next_document(spark):
    texts = [text(1, 200), text(2, 200), "", None]
    got = {r["doc_id"]: r for r in fingerprints.compare_with_edits(frame(spark, texts)).collect()}
    assert len(got) == 4 and got[0]["near_edited"] > 0.5 > got[0]["near_next"] and got[2]["near_next"] == 1
    assert fingerprints.compare_with_edits(frame(spark, [])).count() == 0


def test_fingerprints_keep_every_document_with_large_keys(spark):
    docs = spark.range(12_000).selectExpr("xxhash64(id) | (1L << 62) as doc_id", "concat('text number ', id) as text")
    got = fingerprints.compare_with_edits(docs).select("doc_id")
    assert got.count() == 12_000 and not docs.select("doc_id").exceptAll(got).count()


def test_nearest_vectors_match_brute_force(spark):
    rows = np.random.default_rng(0).normal(size=(600, 8))
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [float(x) for x in rows[5]])]
    df = spark.createDataFrame(data, "vec_id bigint, embedding array<double>")
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in vectors.nearest_vectors(df, df.where("vec_id % 100 = 0"), 5).collect()}
    full = np.vstack([rows, rows[5]])
    ids = np.array([*range(600), 603])
    hits = 0
    for q in range(0, 600, 100):
        score = full @ rows[q]
        score[q] = -np.inf
        hits += len({got[q, k] for k in range(1, 6)} & set(ids[np.lexsort((ids, -score))[:5]]))
    assert (600, 1) not in got and hits >= 27


def test_vectors_of_queries_are_not_repeated_for_each_list(spark, monkeypatch):
    made, run = [], vectors.map_batches
    monkeypatch.setattr(vectors, "map_batches", lambda df, function, schema: made.append(schema) or run(df, function, schema))
    df = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(300)], "vec_id bigint, embedding array<double>")
    assert vectors.nearest_vectors(df, df.where("vec_id < 2"), 3).count() == 6
    assert [schema for schema in made if "query" in schema] == ["query bigint, list bigint, place bigint"]


def test_nearest_vectors_are_found_among_hundreds_of_lists(spark):
    rows = np.random.default_rng(1).normal(size=(60_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    table = pa.table({"vec_id": np.arange(len(rows)), "embedding": pa.FixedSizeListArray.from_arrays(rows.ravel(), 64).cast(pa.list_(pa.float64()))})
    df = spark.createDataFrame(table)
    found = vectors.nearest_vectors(df, df.where("vec_id % 200 = 0"), 20).select("query_id", "vec_id").collect()
    asked = np.arange(0, len(rows), 200)
    score = rows[asked] @ rows.T
    score[np.arange(len(asked)), asked] = -np.inf
    true = {(int(q), int(v)) for q, best in zip(asked, np.argpartition(-score, 20, axis=1)[:, :20]) for v in best}
    assert len(true & {tuple(r) for r in found}) >= 0.9 * len(true)


def test_a_walk_over_the_graph_finds_the_nearest_centres():
    draw = np.random.default_rng(5)
    centres = vectors.fit_centres(draw.normal(size=(20_000, 64)), 5000)
    x = draw.normal(size=(200, 64))
    assert len(centres.points) > vectors.VIEW * centres.graph.shape[1] // 4  # else all are measured
    near, distance = centres.nearest(x, vectors.COPIES)
    exact = ((x[:, None] - centres.points[None]) ** 2).sum(axis=2)
    true = np.argsort(exact, axis=1)[:, : vectors.COPIES]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(near, true)]) >= 0.9 * vectors.COPIES
    assert np.allclose(distance, np.take_along_axis(exact, near, 1), rtol=1e-4)


def test_word_vectors_of_a_large_batch_take_little_memory():
    batch = pa.record_batch([pa.array([text(0, 20_000)] * 400)], ["text"])  # 24 MB
    quality.neighbour_sums(iter([batch.slice(0, 1)]))
    tracemalloc.start()
    sums = quality.neighbour_sums(iter([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * batch.nbytes
    assert np.array_equal(sums, 400 * quality.neighbour_sums(iter([batch.slice(0, 1)])))


def test_tasks_receive_long_texts_in_small_batches(spark):
    tasks.send_package(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["size"])

    long = spark.range(2000, numPartitions=1).select(F.repeat(F.lit("x"), F.lit(10_000)).alias("text"))
    found = [r["size"] for r in long.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) >= 20_000_000 and max(found) <= tasks.SLICE


def test_quality_is_learned_on_other_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.quality_scores(docs, labels).where("held_out").join(labels, "doc_id").select("score", "quality").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.97


def test_components_reach_the_smallest_id_over_chains_and_hubs(spark):
    rng = np.random.default_rng(3)
    chain = [(i, i + 1) for i in range(1000, 1040)]
    hub = [(500, i) for i in range(400, 440)]
    loose = [tuple(map(int, pair)) for pair in rng.integers(0, 120, (70, 2))]
    pairs = chain + hub + loose + [(7, 7)]
    parent = {i: i for pair in pairs for i in pair}
    for _ in parent:
        for a, b in pairs:
            parent[a] = parent[b] = min(parent[a], parent[b])
    linked = {i for a, b in pairs if a != b for i in (a, b)}
    found = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert len(found) == len(linked)
    assert {(r["id"], r["component"]) for r in found} == {(i, parent[i]) for i in linked}
    assert not connected_components(spark.createDataFrame([], "a bigint, b bigint")).collect()
