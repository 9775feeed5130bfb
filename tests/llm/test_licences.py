"""Licence notices: standard texts told apart, in the middle of other text and with small changes."""

import pytest

from vatio.llm import licence_texts, licences

FILLER = "The committee met on Tuesday and spoke about the garden, the roof and the price of bread. " * 3
TEXTS = [(licence, text) for licence, texts in licence_texts.TEXTS.items() for text in texts]
SHORT = [
    ("MIT", "It is released under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the terms of the GNU General Public License version 3.0."),
]


@pytest.mark.parametrize("licence, text", TEXTS + SHORT)
def test_wordings_are_told_apart(licence, text):
    for around in (text, f"{FILLER}{text} {FILLER}", f"{FILLER}\n\n" + text.replace(". ", ".\n\n") + f"\n{FILLER}"):
        assert [x.licence for x in licences.notices(around)] == [licence]


def test_differing_words_are_reported():
    changed = licence_texts.MIT_GRANT.replace("free of charge", "free of any charge").replace("sublicense, ", "")
    (found,) = licences.notices(changed)
    assert found.licence == "MIT" and found.missing == ["sublicense"] and found.added == ["any"]


def test_mentions_are_no_notices():
    for text in ("", "No licence was found on the table.", "He lost his driving licence under the bridge of the MIT campus.", "Unlike the MIT License, this text says nothing. " + FILLER):
        assert not licences.notices(text)


def test_each_notice_has_its_line(spark):
    texts = [f"one\n\ntwo Released under the MIT License.\n{FILLER * 9}\nLicensed under CC BY 4.0.", None, "", "nothing"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, licence int")
    got = licences.licence_notices(docs).select("doc_id", "line", "licence").collect()
    assert sorted(map(tuple, got)) == [(0, 2, "MIT"), (0, 4, "CC-BY-4.0")]
    assert not licences.licence_notices(docs.limit(0)).collect()
