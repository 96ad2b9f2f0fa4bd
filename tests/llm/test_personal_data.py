"""Personal data by patterns and by similar tokens; all addresses and numbers are made up."""

import re

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import personal_data as pd

PATTERNS = {
    1: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    2: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    3: r"[0-9]([\x20-]?[0-9])+",
    4: r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_matches(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            if (
                kind == 1
                or (kind == 2 and all(int(p) <= 255 for p in match[0].split(".")))
                or (kind == 3 and 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0)
                or (kind == 4 and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


TEXTS = [
    "ann.lee@mail.example.com, a@b@c.de @x.y x@y x@y.z.! a@b.c@d.e é.é@mail.fr",
    "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.255 1.2.3 1..2.3.4 v1.2.3.4x 9999.1.2.3.4",
    "4111 1111 1111 1111, 4111-1111-1111-1111 4111111111111112 4111  111111111111 0000000000000 " + "0" * 19 + " " + "0" * 20,
    "+1 (202) 555-0147 +12025550147. +1+2 +33 1 99 00 12 34) +123456789012345 +1234567890123456 ++44 20 7946 0958",
    "+4111111111111 111 and +0.0.0.0.0.0.0.0.0",
]


def test_patterns_match_from_left_to_right():
    # Every text also without each of its first characters, to move all matches.
    for text in [t[i:] for t in TEXTS for i in range(len(t))]:
        assert pd.pattern_matches(text) == list(plain_matches(text)), text


@pytest.mark.parametrize("text", ["x" * 300_000 + "@", "1" * 300_000, "@" * 300_000, "1." * 100_000, "+" * 300_000, "1 " * 100_000 + "a", "a@b." * 50_000, "0" * 9000 + ".0.0.0"])
def test_long_texts_take_no_longer(text):
    pd.find_tokens(text)


def links_of(texts):
    docs = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    (batch,) = pd._tokens_of_texts([docs])
    return pd.read_links(batch)


def test_messages_give_exact_chances_on_a_tree():
    chosen = np.random.default_rng(5)
    model = pd.Model(chosen.normal(size=(26, 5)), chosen.normal(size=(5, 5)), np.diag(chosen.normal(size=5)))
    links = links_of(["12 34 567, 89; 4155550", "call +1 202 555 0147 or 5550147" + "." * 60 + "7, 8"])
    known = links.kind > 0
    got = pd.label_chances(links, model)
    own = pd.features(links.shape) @ model.features
    total, chances = 0, np.zeros_like(got)
    for labels in np.ndindex(*[5] * len(own)):
        if any(known & (np.array(labels) != links.kind)):
            continue
        score = sum(own[i, k] for i, k in enumerate(labels) if not known[i])
        score += sum(model.chain[labels[a], labels[b]] for a, b in zip(*links.chain, strict=True))
        score += sum(model.similar[labels[a], labels[b]] for a, b in zip(*links.similar, strict=True))
        total += np.exp(score)
        chances[np.arange(len(own)), labels] += np.exp(score)
    assert np.allclose(got, chances / total)


@pytest.fixture(scope="module")
def corpus(make_text):
    rows = []
    for i in range(300):
        area, line, words = 200 + i, 1000 + 7 * i, make_text(i, 30)
        phone = [f"+1 ({area}) 555-{line}", f"+{area} 555 {line}", f"+1 {area}-555-{line}", f"+1{area}555{line}"][i % 4]
        number = [f"{i * 7919 + 10**9}", f"{i}, {i + 1}"][i % 2]
        parts = [phone, number, f"a{i}.b@mail.example.com", str(1900 + i)][: 2 + i % 3]
        rows.append((i, f" {words} ".join(["", *parts, *parts[: 1 + i % 2], ""])))
    return rows


def test_similar_tokens_get_the_same_label(spark, corpus, make_text):
    far = make_text(1, 500)
    bare = f"+1 (917) 555-0123 {far} 917 555-0123 {far} 2026 and 1234567890"
    docs = spark.createDataFrame([*corpus, (1000, bare), (1001, f"{far} 917-555 {far}")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in pd.find_personal_data(docs).collect()}
    assert [(bare[s.start : s.end], s.kind, s.by_pattern) for s in found[1000]] == [("+1 (917) 555-0123", "phone", True), ("917 555-0123", "phone", False)]
    assert found[1001] == []
    for i, text in corpus:
        assert [(s.kind, s.start, s.end) for s in found[i]] == [(pd.KINDS[k - 1], a, b) for k, a, b in plain_matches(text)]


def test_odd_rows(spark, odd_documents, no_documents):
    found = pd.find_personal_data(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert not any(r.spans for r in found)
    assert pd.find_personal_data(no_documents).count() == 0
