"""Exact encodings, and shards of equal bytes."""

import os
import random
from collections import Counter

import pytest

from ledgerflow.llm.shards import assign_shards, best_fit, pack_equal
from ledgerflow.llm.tokens import encode_decode, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path(None))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
@pytest.mark.parametrize("long_bytes, block_bytes", [(500, 60), (1 << 20, 60)])
def test_encodings_equal_the_library(spark, tokenizer, odd_documents, long_bytes, block_bytes):
    chosen = random.Random(5)
    # Made-up texts: runs without any split, white space at cuts, special tokens as text.
    texts = ["".join(chosen.choices("abcde", k=4000)), "\n\n  \n" * 300, "x1y2" * 500 + "  tail ", "世界" * 800 + "<|endoftext|>" * 9, "don't !?" * 300, "".join(chosen.choices("ab \n'1é!s", k=5000))]
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    rows = encode_decode(docs, long_bytes=long_bytes, block_bytes=block_bytes).collect()
    want = Counter((r.doc_id, tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids), r.text or "") for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in rows) == want


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_no_texts_have_no_tokens(no_documents):
    assert encode_decode(no_documents).count() == 0


def test_best_fit_takes_the_tightest_shard():
    # 6 and 5 open two shards of 9; 3 fits the shard with 3 left, 4 the one with 4 left.
    assert best_fit([6, 5, 4, 3], 9, 2) == [0, 1, 1, 0]
    assert best_fit([6, 6, 6], 9, 2) is None


def test_a_group_above_its_share_stands_alone():
    placed = pack_equal([(100, "big"), *((1, i) for i in range(30))], 4)
    sizes = Counter(placed[i] for i in range(30))
    assert placed["big"] not in sizes and set(sizes.values()) == {10}


def test_shards_hold_whole_groups_and_gapless_slots(spark, odd_documents, make_text):
    more = spark.createDataFrame([(i, make_text(i % 300, 5 + i % 40)) for i in range(1000, 2000)], "doc_id long, text string")
    docs = odd_documents.select("doc_id", "text").union(more)
    rows = assign_shards(docs, shards=5, slot_rows=50).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    assert len({(r.text_crc32, r["size"], r.shard) for r in rows}) == len({(r.text_crc32, r["size"]) for r in rows})
    for shard in range(5):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_no_documents_need_no_shards(no_documents):
    assert assign_shards(no_documents).count() == 0
