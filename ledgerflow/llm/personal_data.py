"""Personal data in texts: emails, IP addresses, card and phone numbers.

Patterns find what is written in full. The same person's data often stands elsewhere in
the text in a form that no pattern knows, such as a phone number without its country
code. A skip-chain conditional random field finds these: tokens that stand close together
are linked as in a chain, and tokens that repeat or resemble each other are linked however
far apart they are. All such links share one table of potentials. Messages pass along
all links for a fixed number of rounds, so that labels agree within each document; what
the patterns found keeps its label and only informs the others.

The potentials are learnt from the pattern matches of all documents. A third of the weight
goes to tokens whose telltale marks are hidden (plus sign, check digit, proper form), and a
third to tokens that are hidden altogether, so that shape and links learn to stand in for
what is missing.
"""

from __future__ import annotations

import re
from bisect import bisect
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import written
from ledgerflow.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0: no personal data
NONE = LABELS  # no neighbour

DIGITS = (7, 9, 13, 20)
NEAR = 40
ROUNDS = 20
CERTAINTY = 0.9
MAX_PATTERNS = 20_000
STEPS = 400

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match always begins where its digits begin; saying so keeps long numbers from being tried at every digit.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<!\w)[0-9](?:(?:[ .-]|\) ?| ?\()?[0-9])*(?!\w)")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_EDGE = " \t\r\n.,;:!?\"'()[]{}<>*&%$#"


class Model(NamedTuple):
    """Scores of every label by features, by the label before or after in the chain, and by a similar token's label."""

    features: np.ndarray
    chain: np.ndarray
    similar: np.ndarray


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def small_part(digits: str) -> bool:
    """Whether a number of any length is 255 at most."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses that don't overlap, looked for around each at sign."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done))
        at = text.find("@", max(at + 1, done))
    return found


def pattern_matches(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of everything the patterns find, by kind (1: email) and start."""
    found = [(1, *span) for span in emails(text)]
    found += [(2, *m.span()) for m in _IP.finditer(text) if all(small_part(p) for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = _NOT_DIGITS.sub("", match[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((3, *match.span()))
    if "+" in text:
        found += [(4, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def describe(token: str) -> tuple[int, str]:
    """Shape of a token in bits, and what similar tokens have in common with it (empty: nothing).

    Bits 0 to 3 are the telltale marks (plus sign, right check digit, proper form, wrong check digit
    or number above 255), 4 to 8 say what it contains, 9 to 11 how many digits and 12 to 14 how many
    groups of digits.
    """
    if "@" in token:
        name = token.partition("@")[0].strip(_EDGE).lower()
        return bool(_DOMAIN.fullmatch(token.partition("@")[2])) << 2 | 1 << 4, name if len(name) > 2 else ""
    groups = [g for g in _NOT_DIGITS.split(token) if g]
    digits = "".join(groups)
    card, dotted = 13 <= len(digits) <= 19, len(groups) == 4 == token.count(".") + 1
    checked, small = card and passes_luhn(digits), dotted and all(small_part(g) for g in groups)
    marks = token.startswith("+") | checked << 1 | small << 2 | (card > checked or dotted > small) << 3
    contents = ("." in token) << 5 | ("-" in token) << 6 | ("(" in token) << 7 | (" " in token) << 8
    return marks | contents | bisect(DIGITS, len(digits)) << 9 | min(len(groups), 7) << 12, digits[-7:] if len(digits) > 6 else ""


def find_tokens(text: str) -> list[tuple[int, int, int, int, int]]:
    """``(start, end, kind, shape, similar)`` of every token that may be personal data, in order.

    These are the pattern matches, and other numbers and words with an at sign between
    them (kind 0). ``similar`` is the number of the last similar token before, or -1.
    """
    known = sorted((start, end, kind) for kind, start, end in pattern_matches(text))
    spans, done = [], 0
    for start, end, kind in [*known, (len(text), len(text), 0)]:
        at = text.find("@", done, start)
        while at >= 0:
            first, last = at, at + 1
            while first > done and not text[first - 1].isspace():
                first -= 1
            while last < start and not text[last].isspace():
                last += 1
            word = text[first:last]
            first += len(word) - len(word.lstrip(_EDGE))
            last -= len(word) - len(word.rstrip(_EDGE))
            if first < last:
                spans += [(*m.span(), 0) for m in _NUMBER.finditer(text, done, first)]
                spans.append((first, last, 0))
            done = max(last, at + 1)
            at = text.find("@", done, start)
        if done < start:
            spans += [(*m.span(), 0) for m in _NUMBER.finditer(text, done, start)]
        if kind:
            spans.append((start, end, kind))
        done = max(done, end)
    last_of: dict[str, int] = {}
    tokens = []
    for i, (start, end, kind) in enumerate(spans):
        shape, key = describe(text[start:end])
        tokens.append((start, end, kind, shape, last_of.get(key, -1)))
        if key:
            last_of[key] = i
    return tokens


class Links(NamedTuple):
    """Tokens of several texts as arrays, and the linked pairs among them."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    shape: np.ndarray
    chain: tuple[np.ndarray, np.ndarray]
    similar: tuple[np.ndarray, np.ndarray]


def read_links(batch: pa.RecordBatch) -> Links:
    lists = batch["start"]
    first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    start, end, kind, shape, similar = (batch[c].flatten().to_numpy() for c in ("start", "end", "kind", "shape", "similar"))
    text = np.repeat(np.arange(len(batch)), np.diff(first))
    left = np.flatnonzero((text[1:] == text[:-1]) & (start[1:] - end[:-1] <= NEAR))
    later = np.flatnonzero(similar >= 0)
    return Links(first, start, end, kind, shape, (left, left + 1), (similar[later] + first[text[later]], later))


def neighbour_labels(links: Links) -> np.ndarray:
    """Labels before and after in the chain, and of the similar tokens before and after (``NONE`` without one)."""
    out = np.full((4, len(links.kind)), NONE)
    for row, (a, b) in ((0, links.chain), (2, links.similar)):
        out[row, b] = links.kind[a]
        out[row + 1, a] = links.kind[b]
    return out


def features(shapes: np.ndarray) -> np.ndarray:
    """One row of zeros and ones for each shape: a constant, the marks, and all else."""
    flags = (shapes[:, None] >> np.arange(9)) & 1
    return np.hstack([np.ones((len(shapes), 1)), flags, np.eye(8)[(shapes >> 9) & 7], np.eye(8)[(shapes >> 12) & 7]])


def learn(patterns: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> Model:
    """Potentials that make each token's label likeliest, given its shape and its neighbours' labels.

    A pattern is a shape, a label and the four labels of :func:`neighbour_labels`.
    """
    shape, label, before, after, similar_before, similar_after = np.vstack([patterns] * 3).T
    x = features(shape)
    x[len(patterns) :, 1:5] = 0
    x[2 * len(patterns) :, 1:] = 0
    weight = np.tile(counts, 3)[:, None] / max(3 * counts.sum(), 1)
    wanted = np.eye(LABELS)[label]
    given = [np.eye(LABELS + 1)[n][:, :LABELS] for n in (before, after, similar_before, similar_after)]
    sizes = [x.shape[1], LABELS, LABELS]
    cuts = np.cumsum(sizes)[:-1]
    values = np.zeros((sum(sizes), LABELS))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        of_features, chain, similar = np.split(values, cuts)
        scores = x @ of_features + given[0] @ chain + given[1] @ chain.T + (given[2] + given[3]) @ similar
        chance = np.exp(scores - scores.max(1, keepdims=True))
        error = (chance / chance.sum(1, keepdims=True) - wanted) * weight
        of_similar = (given[2] + given[3]).T @ error
        gradient = np.vstack([x.T @ error, given[0].T @ error + (given[1].T @ error).T, (of_similar + of_similar.T) / 2]) + values / max(3 * counts.sum(), 1)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return Model(*np.split(values, cuts))


def label_chances(links: Links, model: Model, rounds: int = ROUNDS) -> np.ndarray:
    """Chance of every label for every token, after ``rounds`` of messages along all links."""
    own = features(links.shape) @ model.features
    known = links.kind > 0
    own[known] = np.where(np.arange(LABELS) == links.kind[known, None], 0, -1e3)
    (a, b), (c, d) = links.chain, links.similar
    source, target = np.concatenate([a, b, c, d]), np.concatenate([b, a, d, c])
    back = np.concatenate([len(a) + np.arange(len(a)), np.arange(len(a)), 2 * len(a) + len(c) + np.arange(len(c)), 2 * len(a) + np.arange(len(c))])
    tables = np.exp(np.stack([model.chain, model.chain.T, model.similar]))
    groups = np.cumsum([0, len(a), len(a), 2 * len(c)])
    messages = np.zeros((len(source), LABELS))

    def beliefs() -> np.ndarray:
        return own + np.stack([np.bincount(target, messages[:, k], len(own)) for k in range(LABELS)], axis=1)

    for _ in range(rounds if len(source) else 0):
        sent = beliefs()[source] - messages[back]
        sent = np.exp(sent - sent.max(1, keepdims=True))
        for table, i, j in zip(tables, groups[:-1], groups[1:], strict=True):
            messages[i:j] = np.log(sent[i:j] @ table)
        messages -= messages.max(1, keepdims=True)
    belief = beliefs()
    chance = np.exp(belief - belief.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def _pattern_counts(batches):
    for batch in batches:
        links = read_links(batch)
        code = links.shape.astype(np.int64) * LABELS + links.kind
        for labels in neighbour_labels(links):
            code = code * (LABELS + 1) + labels
        codes, counts = np.unique(code, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["pattern", "n"])


def fit(tokens: DataFrame, max_patterns: int = MAX_PATTERNS) -> Model:
    """Learn from the ``max_patterns`` most frequent patterns among all tokens; shapes and labels allow no endless variety."""
    counted = tokens.mapInArrow(_pattern_counts, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "pattern").limit(max_patterns).collect()
    code, columns = np.array([r.pattern for r in rows], np.int64), []
    for base in [LABELS + 1] * 4 + [LABELS]:
        columns.append(code % base)
        code = code // base
    return learn(np.stack([code, *columns[::-1]], axis=1), np.array([r.n for r in rows], np.int64))


def _tokens_of_texts(batches):
    names = ["start", "end", "kind", "shape", "similar"]
    for batch in batches:
        for part in text_slices(batch, "text"):
            found = [find_tokens(text) if text else [] for text in part["text"].to_pylist()]
            offsets = pa.array(np.concatenate(([0], np.cumsum([len(tokens) for tokens in found]))), pa.int32())
            values = np.array([token for tokens in found for token in tokens], np.int32).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([part["doc_id"], *(pa.ListArray.from_arrays(offsets, pa.array(values[:, i])) for i in range(len(names)))], ["doc_id", *names])


def find_personal_data(docs: DataFrame, certainty: float = CERTAINTY) -> DataFrame:
    """``doc_id, spans`` of every row of ``docs``, each span with ``kind, start, end, by_pattern``.

    Places are code points, ``end`` is exclusive; spans are sorted by kind (email, ip, card,
    phone) and start. Patterns look for each kind from left to right: addresses with a dotted
    domain, four dotted numbers up to 255, 13 to 19 digits that pass the Luhn check, and 9 to 15
    digits after a plus sign. The random field adds tokens whose chance of one kind is
    ``certainty`` or more.

    Texts are read whole; NULL and empty ones have no spans. Repeated rows are returned as
    often as they occur, an empty table gives no rows, and other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lists = ", ".join(f"{name} array<int>" for name in ("start", "end", "kind", "shape", "similar"))
    tokens = written(docs.select("doc_id", "text").mapInArrow(_tokens_of_texts, f"doc_id {id_type}, {lists}"), "personal-data")
    model = fit(tokens)

    def label(batches):
        for batch in batches:
            links = read_links(batch)
            chances = label_chances(links, model)
            likeliest = chances.argmax(1)
            kind = np.where(chances.max(1) >= certainty, likeliest, 0)
            text = np.repeat(np.arange(len(batch)), np.diff(links.first))
            order = np.lexsort((links.start, kind, text))
            order = order[kind[order] > 0]
            spans = pa.StructArray.from_arrays(
                [pa.array(KINDS).take(pa.array(kind[order] - 1)), pa.array(links.start[order]), pa.array(links.end[order]), pa.array(links.kind[order] > 0)],
                ["kind", "start", "end", "by_pattern"],
            )
            offsets = np.concatenate(([0], np.cumsum(np.bincount(text[order], minlength=len(batch))))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), spans)], ["doc_id", "spans"])

    return tokens.mapInArrow(label, f"doc_id {id_type}, spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of pattern matches by kind, their digest, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    matches = F.filter("spans", lambda s: s["by_pattern"])
    kinds = F.transform(matches, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(spans_text(matches), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
