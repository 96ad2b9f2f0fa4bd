"""Packing, archives, search, toxicity and the pipeline on small made-up tables."""

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import packing, toxicity, warc


def test_best_fit_goes_on_to_a_compatible_bin():
    # The fullest bin that holds the last piece has its source already.
    assert packing.best_fit([6, 5, 3], ["a", "b", "a"], [None] * 3, 10) == [(0, 0), (1, 0), (1, 5)]


def test_sequences_are_whole_and_free_of_conflicts(odd_documents, no_documents):
    rows = packing.pack_documents(odd_documents, capacity=1000, with_text=True).collect()
    texts = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        texts[r.doc_id, r.piece].append(r)
    whole = Counter(r.text or "" for r in odd_documents.collect())
    assert sum(len(t.encode()) * n for t, n in whole.items()) == sum(r.n_bytes for r in rows)
    assert "".join(texts[8, k][0].text for k in range(9) if (8, k) in texts) in whole
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append(r)
    for pieces in held.values():
        assert sum(p.n_bytes + 1 for p in pieces) <= 1000
        assert max(Counter(p.source for p in pieces if p.source).values(), default=1) == 1
        ends = sorted((p.offset, p.offset + p.n_bytes + 1) for p in pieces)
        assert all(a[1] == b[0] for a, b in zip(ends, ends[1:], strict=False)) and ends[0][0] == 0
    assert packing.pack_documents(no_documents).count() == 0


def test_near_copies_never_share_a_sequence(spark, make_text):
    texts = []
    for i in range(30):
        words = make_text(300, 100).split()
        words[3 * i + 5] = f"new{i}"  # any two texts have a similarity of 0.8 or more
        texts.append((i, None, " ".join(words)))
    rows = packing.pack_documents(spark.createDataFrame(texts, "doc_id long, source string, text string").coalesce(1)).collect()
    assert len({r.sequence_id for r in rows}) == len(rows) == 30


def test_archives_give_every_page_back(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_ENTRIES", 4)
    made = [(i, f"https://www.Site{i % 3}.example.com:80/p/{i % 7}?q={i}", f"<p>page {i % 11} é</p>") for i in range(60)]
    made += [(100, None, None), (101, "not a url", ""), (None, "http://a.b/\nc", "<p>page 3 é</p>"), (5, made[5][1], made[5][2])]
    pages = spark.createDataFrame([(*m, "x") for m in made], "page_id long, url string, html string, key string")
    index = warc.write_index(warc.write_archives(pages, str(tmp_path / "w")), str(tmp_path / "w/index"))
    rows = warc.read_records(warc.find_captures(index, pages)).collect()
    first = {}
    for i, _, html in made:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    want = Counter()
    for i, _, html in made:
        payload, leads = (html or "").encode(), i == first[html or ""]
        want[i, "response" if leads else "revisit", None if leads else first[html or ""], len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), payload if leads else None] += 1
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload is not None else None) for r in rows) == want
    one = spark.createDataFrame([(made[8][1],), ("http://nowhere.example/",)], "url string")
    assert [r.page_id for r in warc.read_records(warc.find_captures(index, one)).collect()] == [8]
    assert warc.read_records(warc.find_captures(warc.write_index(warc.write_archives(pages.limit(0), str(tmp_path / "e")), str(tmp_path / "e/i")), pages)).count() == 0


def test_toxicity_is_learnt_from_labels(spark, make_text, odd_documents, no_documents):
    # Invented insults stand for real ones.
    texts = [make_text(i, 60) + (" you grumbol snarfik" if i % 4 == 0 else " you friend") for i in range(600)]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    labels = spark.createDataFrame([(100 + i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id >= 100]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) / len(held) > 0.95
    assert toxicity.drop_toxic(odd_documents, labels.limit(0)).columns == odd_documents.columns
    assert toxicity.score_toxicity(no_documents, labels).count() == 0
