"""Runs against a brute-force search over all periods."""

import hashlib
import random
import re

import pytest

from ledgerflow.llm.periodic_runs import collapse_runs, run_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text, min_words=6, min_periods=4):
    words = WORD.findall(text or "")
    found, repeated = {}, set()
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(min_words, min_periods * period) and (start, length) not in found:
                found[start, length] = period
                repeated |= set(range(start + period, start + length))
            start = end + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    return runs, " ".join(w for i, w in enumerate(words) if i not in repeated)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def texts():
    chosen = random.Random(11)
    for letters in ("a", "ab", "abc", "abcdefgh"):
        for size in (1, 5, 6, 7, 40, 300):
            yield " ".join(chosen.choices(letters, k=size))
    for _ in range(60):
        parts = []
        for _ in range(chosen.randint(1, 5)):
            unit = chosen.choices("abcdef", k=chosen.randint(1, 9))
            parts += (unit * 9)[: chosen.randint(1, 8 * len(unit))]
            parts += chosen.choices("abcdef", k=chosen.randint(0, 3))
        yield " ".join(parts)
    yield " ".join(["same"] * 20_000)
    yield "a b " * 7 + " " + "\t\n\x0b\x0c\r a b"
    yield " ".join(f"the line again and again w{i}" for i in range(3000))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_brute_force(spark, limits):
    rows = list(enumerate(t for t in texts() if len(t) < 20_000 or limits == (6, 4)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs, *limits).collect()}
    for i, text in rows:
        if len(text) < 20_000:
            assert result[i] == brute_force(text, *limits), text
        elif text.startswith("same"):
            assert result[i] == ([(0, 20_000, 1)], "same")
        else:
            assert result[i] == ([], text)


def test_odd_rows(spark, odd_documents, no_documents):
    result = {(r.doc_id, r.collapsed, len(r.runs)) for r in collapse_runs(odd_documents).collect()}
    want = {(r.doc_id, brute_force(r.text)[1], len(brute_force(r.text)[0])) for r in odd_documents.collect() if len(r.text or "") < 9000}
    assert want <= result
    assert collapse_runs(odd_documents).count() == odd_documents.count()
    assert collapse_runs(no_documents).count() == run_report(no_documents).count() == 0


def test_report_names_the_longest_run(spark):
    text = "x " + "a b " * 4 + "y " + "c d e f " * 4 + "c z " + "g h " * 8 + "g"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, second = run_report(docs).orderBy("doc_id").collect()
    lines = "1,8,2\n10,17,4\n28,17,2\n"
    assert tuple(first) == (1, 3, 10, 17, 4, 4250, digest(lines), digest("x a b y c d e f z g h"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest(""))
