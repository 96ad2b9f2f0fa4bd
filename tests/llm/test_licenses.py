"""Licence texts are found whatever their case, punctuation, line breaks and holders."""

import textwrap
from pathlib import Path

from ledgerflow.llm import licenses
from ledgerflow.llm.license_texts import LICENSE_TEXTS
from ledgerflow.llm.licenses import scan_licenses


def scan(spark, texts):
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    return {r.doc_id: (r.license_id, r.notice_ids) for r in rows}


def test_whole_texts(spark):
    mit = next(text for name, text in LICENSE_TEXTS if name == "MIT")
    rewrapped = "Copyright (c) 2021 Example Holder\nAll rights reserved.\n\n" + mit.replace(", ", ",\n").upper()
    found = scan(spark, [mit, rewrapped, mit.replace("sublicense", "sub-license"), mit + " But not on Mondays.", "The MIT licence is short."])
    assert [found[i][0] for i in range(5)] == ["MIT", "MIT", "MIT", None, None]


def test_usual_license_files(spark):
    mit = next(text for name, text in LICENSE_TEXTS if name == "MIT")
    usual = f"MIT License\n\nCopyright (c) 2021 Example Holder\n\n{mit}"
    apache = (Path(licenses.__file__).parent / "known_licenses/Apache-2.0.txt").read_text()
    other = "Copyright 2021 Example Holder. " + "These are other terms. " * 10
    found = scan(spark, [usual, usual.replace("\n", " "), f"Copyright (c) 2021 Example Holder {mit}".replace("\n", " "), apache, " ".join(apache.split()), other])
    assert [found[i][0] for i in range(6)] == ["MIT", "MIT", "MIT", "Apache-2.0", "Apache-2.0", None]
    empty, kept = (scan_licenses(spark.createDataFrame([(1, t)], "doc_id int, text string")).first().text_digest for t in ("", other))
    assert empty != kept


def test_full_texts_whatever_their_line_breaks(spark):
    texts, names = [], []
    for path in sorted((Path(licenses.__file__).parent / "known_licenses").iterdir()):
        text = path.read_text("utf-8")
        words = " ".join(text.split())
        texts += [text, words, *(textwrap.fill(words, width) for width in (50, 60, 77, 100))]
        names += [path.stem] * 6
    filled = next(t for t in texts if "[yyyy]" in t).replace("[yyyy] [name of copyright owner]", "2021 Example Holder")
    texts += [filled, textwrap.fill(" ".join(filled.split()), 60)]
    found = scan(spark, texts)
    assert [found[i][0] for i in range(len(texts))] == [*names, "Apache-2.0", "Apache-2.0"]


def test_notices_inside_other_texts(spark):
    found = scan(spark, ["Some words.\n  Released under the MIT Licence!\nMore.\nLicensed under CC BY-NC 4.0", "We were released under the MIT License."])
    assert found == {0: (None, ["CC-BY-NC-4.0", "MIT"]), 1: (None, [])}


def test_odd_rows(odd_documents, no_documents):
    rows = scan_licenses(odd_documents).collect()
    assert sum(r.copies for r in rows) == odd_documents.count()
    assert {r.license_id for r in rows} == {None}
    assert [r.copies for r in rows if r.doc_id == 1] == [2]
    assert scan_licenses(no_documents).count() == 0
