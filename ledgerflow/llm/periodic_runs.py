"""Stretches of text that repeat themselves, and the text without the repetitions.

A run is a stretch of words in which every word equals the one a fixed period before it.
Two places of a text that continue alike, but whose words before and after differ, are a
maximal pair. If they lie close together, compared with the number of words they share,
the stretch from the first place to the end of the second is a run, complete at both ends.

Maximal pairs come from the tree of common-prefix intervals over the sorted suffixes of
the text, built from the longest common prefixes down. An interval lists its places in
order, each in the class of the word to its left. When two intervals meet, every place of
the smaller list looks up its neighbours in the larger one; neighbours of different
classes are maximal pairs. Places further apart can't add a run, since all near
occurrences of such a prefix stand one period apart.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import text_slices

MIN_WORDS = 6
MIN_PERIODS = 4
RUNS = "array<struct<start:long,length:long,period:long>>"
SLICE_BYTES = 4 << 20


def _regroup(rank: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Sort groups of ``places`` that share ``length`` words by the words that follow, and return those still in groups.

    ``rank`` gives every place the sorted position of its group's first place.
    """
    key = rank[places] * len(rank) + rank[places + length]
    order = np.argsort(key)
    places, key = places[order], key[order]
    old, at = rank[places], np.arange(len(places))
    starts = np.append(True, key[1:] != key[:-1])
    group = np.maximum.accumulate(np.where(starts, at, 0))
    old_group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), at, 0))
    rank[places] = old + group - old_group
    return places[~(starts & np.append(starts[1:], True))]


def sorted_repeats(words: np.ndarray, least: int) -> np.ndarray:
    """Places whose next ``least`` words occur again, and perhaps some whose next half do, sorted by all that follows.

    ``words`` are numbers, with one that occurs nowhere else after each text.
    """
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    starts = np.append(True, ordered[1:] != ordered[:-1])
    rank = np.empty(len(words), np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(len(words)), 0))
    places = order[~(starts & np.append(starts[1:], True))]
    repeats, length = places, 1
    while len(places):
        places = _regroup(rank, places, length)
        length *= 2
        if length <= least:
            repeats = places
    return repeats[np.argsort(rank[repeats])]


def shared_words(words: np.ndarray, order: np.ndarray) -> list[int]:
    """How many words each place of ``order`` has in common with the one before it."""
    text = words.tolist()
    where = np.argsort(order)
    places, before = order[where].tolist(), np.append(-1, order[:-1])[where].tolist()
    found, shared, last = [], 0, -2
    for place, other in zip(places, before, strict=True):
        shared = shared - 1 if place == last + 1 and shared else 0
        if other >= 0:
            while text[place + shared] == text[other + shared]:
                shared += 1
        else:
            shared = 0
        found.append(shared)
        last = place
    out = np.empty(len(order), np.int64)
    out[where] = found
    return out.tolist()


def find_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run with ``min_words`` words and ``min_periods`` periods or more.

    ``words`` are numbers, with one that occurs nowhere else after each text.
    ``min_periods`` is 2 at least; the period of a run is its smallest one.
    """
    least = min(max(min_words - period, (min_periods - 1) * period) for period in range(1, min_words + 1))
    order = sorted_repeats(words, least)
    if not len(order):
        return []
    shared = shared_words(words, order)
    left = np.append(-1, words[:-1]).tolist()
    # Places are counted from the end: in periodic text, suffixes sort from the last to the first.
    size = len(words)
    period_of: dict[tuple[int, int], int] = {}
    open_intervals: list[tuple[int, list[int]]] = []
    for place, following in zip(order.tolist(), [*shared[1:], 0], strict=True):
        places = [size - place]
        while open_intervals and open_intervals[-1][0] >= following:
            common, larger = open_intervals.pop()
            smaller = places
            if len(smaller) > len(larger):
                smaller, larger = larger, smaller
            for a in smaller:
                at = bisect_left(larger, a)
                for b in larger[max(at - 1, 0) : at + 1]:
                    period = abs(a - b)
                    length = common + period
                    if length >= min_periods * period and length >= min_words and left[size - a] != left[size - b]:
                        run = (size - max(a, b), length)
                        period_of[run] = min(period, period_of.get(run, period))
            if len(smaller) == 1:
                larger.insert(at, smaller[0])
            else:
                larger += smaller
                larger.sort()
            places = larger
        if following >= least:
            open_intervals.append((following, places))
        else:
            open_intervals.clear()
    return sorted((start, length, period) for (start, length), period in period_of.items())


def _collapse(texts: list[bytes | None], min_words: int, min_periods: int) -> tuple[list[list[dict]], list[str]]:
    """Runs of every text, and its words without the repetitions."""
    split = [(text or b"").split() for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    codes = pa.array([word for words in split for word in words], pa.binary()).dictionary_encode()
    text_of = np.repeat(np.arange(len(texts)), counts)
    # Equal words of different texts get different numbers, so that only places of one text are compared.
    different = len(codes.dictionary) + 1
    words = np.insert(codes.indices.to_numpy() + text_of * different, np.cumsum(counts), np.arange(1, len(texts) + 1) * different - 1)
    first = np.concatenate(([0], np.cumsum(counts + 1)))
    runs, repeated = [[] for _ in texts], np.zeros(len(words) + 1, np.int64)
    for start, length, period in find_runs(words, min_words, min_periods):
        i = int(np.searchsorted(first, start, side="right")) - 1
        runs[i].append({"start": start - int(first[i]), "length": length, "period": period})
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = np.cumsum(repeated) == 0
    for i, found in enumerate(runs):
        if found:
            split[i] = [word for word, keep in zip(split[i], kept[first[i] :].tolist(), strict=False) if keep]
    return runs, [b" ".join(words).decode() for words in split]


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """``doc_id, runs, collapsed`` of every row of ``docs``.

    Words are what white space (space, tab and line ends of ASCII) divides, compared
    exactly. ``runs`` lists the start (word number from 0), length and smallest period of
    every stretch of ``min_words`` words and ``min_periods`` periods or more that no
    neighbouring word extends, by start. ``collapsed`` holds the words joined by single
    spaces, without those that any run contains after its first period.

    Texts are read whole. NULL and empty texts have no runs and collapse to an empty text.
    Repeated rows are returned as often as they occur, an empty table gives no rows, and
    other columns are ignored.
    """

    def collapse(batches):
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES):
                runs, texts = _collapse(part["text"].cast(pa.large_binary()).to_pylist(), min_words, min_periods)
                kinds = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(runs, kinds), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest run, and digests of all runs and of the collapsed text.

    Ties for the longest run go to the smaller start, then period; without runs its
    columns are NULL. ``exponent_milli`` is a thousand times its length in periods, rounded down.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    numbers = ("start", "length", "period")
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[n].cast("string") for n in numbers)), F.lit("\n"))), "")
    found = collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("run"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("run.length"), -F.col("run.period")
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("run.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("run.length * 1000 div -run.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
