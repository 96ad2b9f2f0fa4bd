"""Near copies of texts and vectors, and passages that texts share, against brute force."""

import itertools
import re

import numpy as np
import pytest

from ledgerflow.llm import near_duplicates, vectors
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.passages import cut_repeated_passages, repeated_passages


def classes(names, linked):
    """Smallest name each one reaches, and its number of links, by comparing all pairs."""
    reach = {n: n for n in names}
    links = dict.fromkeys(names, 0)
    pairs = [p for p in itertools.combinations(names, 2) if linked(*p)]
    for a, b in pairs:
        links[a], links[b] = links[a] + 1, links[b] + 1
    while any(reach[a] != reach[b] for a, b in pairs):
        for a, b in pairs:
            reach[a] = reach[b] = min(reach[a], reach[b])
    return {n: (reach[n], links[n]) for n in names}


def test_components(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(50, 50), (60, 61), (61, 60)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(10, 41), 10), 60: 60, 61: 60}


def test_prefixes_shorten_until_the_recall_is_reached():
    assert near_duplicates.prefix_length(0.8, 0.999) == 4
    assert near_duplicates.prefix_length(0.8, 0.9) > 4


@pytest.mark.parametrize("block", [3, 512])
def test_near_duplicates_equal_all_pairs(spark, make_text, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    texts = {}
    for i in range(60):
        words = make_text(i // 6, 70).split()
        for k in range(i % 6):  # up to five changed words
            words[k * 11] = f"new{i}"
        texts[i] = " ".join(words)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(66)} for i, t in texts.items()}
    want = classes(list(texts), lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    rows = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == want
    assert {r.doc_id for r in rows if r.kept} == {c for c, _ in want.values()}


def test_odd_documents_keep_their_columns(odd_documents, no_documents):
    kept = near_duplicates.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    rows = kept.collect()
    assert all(r.others == "kept" and r.row_hash == r.doc_id for r in rows)
    # 0, 1 (twice) and 2 are near copies; 20 and the row without an id are equal texts.
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == [0, 3, 4, 5, 6, 7, 8, 9, 20]
    assert near_duplicates.drop_near_duplicates(no_documents).count() == 0


def test_shared_passages_are_found_and_cut(spark, make_text):
    shared = make_text(100, 70)
    fuzzy = shared.split()
    fuzzy[30] = "changed"
    texts = {i: f"{make_text(i, 90)}. {shared if i % 2 else ' '.join(fuzzy)}. {make_text(50 + i, 90)}" for i in range(8)}
    texts[8] = make_text(8, 300)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = repeated_passages(docs).collect()
    holder = {r.other_doc_id for r in rows}
    assert len(holder) == 1 and {r.doc_id for r in rows} | holder == set(range(8))
    for r in rows:
        words = re.findall(r"\w+", texts[r.doc_id].encode()[r.start_byte : r.end_byte].decode())
        assert len(words) == r.n_words and 68 <= r.n_words <= 72 and r.n_equal >= 66
    left = {r.doc_id: r.text for r in cut_repeated_passages(docs).collect()}
    assert sum(shared[-200:] in t for t in left.values()) == 1 and left[8] == texts[8]
    assert all(make_text(i, 90) in left[i] for i in range(8))


def test_equal_passages_of_common_sentences_are_found(spark, make_text):
    sentences = [make_text(200 + k, 20) for k in range(3)]
    shared = " ".join(sentences)
    texts = {i: f"{make_text(i, 70)} {sentences[i % 3]} {make_text(100 + i, 70)}" for i in range(60)}
    texts |= {i: f"{make_text(i, 70)} {shared} {make_text(100 + i, 70)}" for i in (60, 61)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    (found,) = repeated_passages(docs).collect()
    assert {found.doc_id, found.other_doc_id} == {60, 61} and found.n_words == found.n_equal == 60
    assert texts[found.doc_id][found.start_byte : found.end_byte] == shared
    assert texts[found.other_doc_id][found.other_start_byte : found.other_end_byte] == shared
    left = {r.doc_id: r.text for r in cut_repeated_passages(docs).collect()}
    assert sum(shared in t for t in left.values()) == 1 and all(left[i] == texts[i] for i in range(60))


def test_changed_passages_of_common_sentences_are_found(spark, make_text):
    """Pairs of texts share 60 words but one; each of the three sentences in them stands in many other texts."""
    rows, pairs = [], 30
    for p in range(pairs):
        sentences = [make_text(10_000 + 3 * p + k, 20) for k in range(3)]
        passage = " ".join(sentences).split()
        changed = [*passage[: 7 + p], "otherword", *passage[8 + p :]]
        rows += [(1000 * p, f"{make_text(20_000 + p, 80)} {' '.join(passage)} {make_text(30_000 + p, 80)}"), (1000 * p + 1, f"{make_text(40_000 + p, 80)} {' '.join(changed)} {make_text(50_000 + p, 80)}")]
        rows += [(1000 * p + 10 + i, f"{make_text(60_000 + 100 * p + i, 40)} {sentences[i % 3]} {make_text(70_000 + 100 * p + i, 40)}") for i in range(60)]
    found = {frozenset((r.doc_id, r.other_doc_id)) for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found <= {frozenset((1000 * p, 1000 * p + 1)) for p in range(pairs)}
    assert len(found) >= 0.9 * pairs


def test_passages_of_odd_documents(odd_documents, no_documents):
    cut = cut_repeated_passages(odd_documents)
    assert cut.columns == odd_documents.columns and cut.count() == odd_documents.count()
    assert all(r.others == "kept" and r.row_hash == r.doc_id for r in cut.collect())
    assert repeated_passages(no_documents).count() == 0


def test_pivots_are_different_vectors(spark):
    made = np.random.default_rng(4).normal(size=(200, 8)).tolist()
    pivots = vectors.choose_pivots(spark.createDataFrame([(v,) for v in made * 10], "embedding array<double>"))
    assert len(pivots) == len(np.unique(pivots, axis=0)) == vectors.MIN_PIVOTS


def test_very_small_and_very_large_vectors(spark):
    rows = [(1, [1e-170, 1e-170]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [1e160, 1e160]), (5, [3e160, 3e160]), (6, [5e-320, 0.0]), (7, [1e308, 1e-308])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.component_id, r.n_links) for r in vectors.near_duplicate_vectors(table).collect()}
    assert found == {1: (1, 2), 4: (1, 2), 5: (1, 2), 2: (2, 2), 6: (2, 2), 7: (2, 2), 3: (3, 0)}


@pytest.mark.parametrize("block", [7, 1024])
def test_vectors_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 16))
    made = {i: (base[i % 40] + random.normal(size=16) * 0.1 * (i % 3), int(i % 40) % 3) for i in range(160)}
    unit = {i: v / np.linalg.norm(v) for i, (v, _) in made.items()}
    want = classes(list(made), lambda a, b: made[a][1] == made[b][1] and unit[a] @ unit[b] >= 0.98)
    # Rows that link with nothing: NULL, empty, zero, non-finite or without a label.
    odd = [(200, None, 1), (201, [], 1), (202, [0.0] * 16, 1), (203, [float("nan")] * 16, 1), (204, [None] * 16, 1), (205, base[0].tolist(), None), (None, [1.0] * 16, 1)]
    table = spark.createDataFrame([(i, v.tolist(), label, "x") for i, (v, label) in made.items()] + [(*o, "x") for o in odd], "vec_id long, embedding array<double>, label int, row string")
    rows = {r.vec_id: (r.component_id, r.n_links) for r in vectors.near_duplicate_vectors(table).collect()}
    assert {i: rows[i] for i in (200, 201, 202, 203, 204, 205, None)} == {i: (i, 0) for i in (200, 201, 202, 203, 204, 205, None)}
    recall = sum(rows[i][1] for i in made) / sum(n for _, n in want.values())
    assert 0.9 <= recall <= 1
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0
