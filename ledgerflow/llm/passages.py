"""Passages that repeat across documents, with small differences allowed.

Runs of six words are hashed, and the smallest hash of every window of neighbouring
runs becomes a seed, so equal stretches always share seeds. Each seed is joined to the
one text that represents all its holders, never to every other holder, which keeps the
work in proportion to the text however common a passage is. Matches between two texts
are chained in order, with costs for gaps, by a Fenwick tree of best chain ends; the
words around each chain are then aligned, and passages of enough words are reported.

A passage may consist of sentences that many other texts hold too. Neighbouring seeds are
therefore also looked up as pairs: where a pair has fewer holders than its parts, the text
that represents them is a further partner, and a single match with it is enough.

One text cannot stand for every text that shares a seed, so equal runs of enough words
that no such passage covers are then matched by a hash of the entire run. No equal
passage is missed, however common its parts are elsewhere.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerflow.llm.staging import ROW_KEY, put_back, set_aside, sorted_groups, with_row_key, written
from ledgerflow.llm.words import mix, split_words, text_slices

SEED_WORDS = 6
WINDOW = 16
MIN_WORDS = 50
MARGIN_BYTES = 600
GAP_COST = 0.05
SEED_GAIN = 60.0
MISMATCH_COST = 3
ALIGN_WORDS = 3
CHAINS_AT_ONCE = 64


def window_minimums(hashes: np.ndarray, first: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """Positions holding the smallest hash of any ``width`` neighbours within one text."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    lowest = hashes
    step = 1
    while step < width:  # minimum over a window that doubles
        move = min(step, width - step)
        lowest = np.minimum(lowest[: len(lowest) - move], lowest[move:]) if len(lowest) > move else lowest[:0]
        step += move
    # A window belongs to one text; texts with fewer runs than a window are windows themselves.
    chosen = np.zeros(len(hashes), bool)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = np.arange(len(lowest))
    inside = owner[: len(lowest)] == owner[width - 1 :] if len(lowest) else np.zeros(0, bool)
    for k in range(width):
        at = starts[inside] + k
        chosen[at[hashes[at] == lowest[inside]]] = True
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width))
    for i in short.tolist():
        chosen[first[i] + int(np.argmin(hashes[first[i] : first[i + 1]]))] = True
    return np.flatnonzero(chosen)


def seeds(docs: DataFrame) -> DataFrame:
    """``seed, row_hash, at`` (byte offset), whether it is the text's first place with that seed, and its ``pair`` with the next one."""

    def find(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words = split_words(rows["text"])
                counts = np.maximum(np.diff(words.first) - SEED_WORDS + 1, 0)
                first = np.concatenate(([0], np.cumsum(counts)))
                word = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)
                hashes = np.zeros(len(word), np.uint64)
                for k in range(SEED_WORDS):
                    hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words.hash[word + k]
                hashes = mix(hashes)
                chosen = window_minimums(hashes, first)
                text = np.searchsorted(first, chosen, side="right") - 1
                seed = hashes[chosen]
                is_first = np.zeros(len(seed), bool)
                is_first[np.unique(mix(seed + text.astype(np.uint64)), return_index=True)[1]] = True
                last = np.append(text[1:] != text[:-1], True)
                pair = mix(seed + np.uint64(31) * np.append(seed[1:], np.uint64(0))[: len(seed)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(seed.view(np.int64)),
                        rows["row_hash"].take(pa.array(text)),
                        pa.array(words.start[word[chosen]].astype(np.int32)),
                        pa.array(is_first),
                        pa.array(pair.view(np.int64), mask=last[: len(seed)]),
                    ],
                    ["seed", "row_hash", "at", "is_first", "pair"],
                )

    return docs.select("row_hash", "text").mapInArrow(find, "seed long, row_hash long, at int, is_first boolean, pair long")


def chain_matches(at: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Chains of matches in the order of both texts: (start, last, other start, other last, matches).

    Several places may match one place of the other text, as in a line that repeats.

    A Fenwick tree over places in the other text holds the best chain that ends at or
    before each; because gap costs add up over both texts, the best predecessor is a
    prefix maximum. Every match belongs to one chain.
    """
    order = np.lexsort((-other, at))
    rank = np.unique(other, return_inverse=True)[1] + 1
    size = int(rank.max()) + 1
    best: list[tuple[float, int]] = [(0.0, -1)] * (size + 1)
    score, before = [0.0] * len(at), [-1] * len(at)
    places, ranks = (at + other).tolist(), rank.tolist()
    for i in order.tolist():
        top, k = (0.0, -1), ranks[i]
        while k > 0:
            top = max(top, best[k])
            k -= k & -k
        reach = top[0] - GAP_COST * places[i] if top[1] >= 0 else 0.0
        score[i], before[i] = (SEED_GAIN + reach, top[1]) if reach > 0 else (SEED_GAIN, -1)
        mine, k = (score[i] + GAP_COST * places[i], i), ranks[i]
        while k <= size:
            best[k] = max(best[k], mine)
            k += k & -k
    chains, used = [], [False] * len(at)
    for end in np.argsort(-np.array(score), kind="stable").tolist():
        i, start, count = end, end, 0
        while i >= 0 and not used[i]:
            used[i] = True
            start, i, count = i, before[i], count + 1
        if count:
            chains.append((int(at[start]), int(at[end]), int(other[start]), int(other[end]), count))
    return chains


def align(a: np.ndarray, b: np.ndarray, anchor: tuple[int, int], min_words: int) -> list[tuple[int, int, int, int, int]]:
    """Passages of two word lists: (start, end, other start, other end, equal words).

    ``anchor`` is a pair of words known to match. Words are paired along its diagonal
    or, if that pairs more of them, through runs of words that occur once in each list.
    """
    if len(a) < min_words or len(b) < min_words:
        return []
    if np.array_equal(a, b):
        return [(0, len(a), 0, len(b), len(a))]
    found, todo = [], [(0, len(a))]
    partner = max(_diagonal_partners(a, b, anchor[1] - anchor[0]), _run_partners(a, b), key=lambda p: (p >= 0).sum())
    gain = np.where(partner >= 0, 1, -MISMATCH_COST)
    while todo:
        low, high = todo.pop()
        if high - low < min_words:
            continue
        total = np.concatenate(([0], np.cumsum(gain[low:high])))
        rise = total - np.minimum.accumulate(total)
        end = int(np.argmax(rise))
        start = int(np.argmin(total[: end + 1]))
        s, e = low + start, low + end
        if end > start:
            t, f = int(partner[s]), int(partner[e - 1]) + 1
            equal = int((partner[s:e] >= 0).sum()) - (e - s)
            while s > low and t > 0 and a[s - 1] == b[t - 1]:
                s, t = s - 1, t - 1
            while e < high and f < len(b) and a[e] == b[f]:
                e, f = e + 1, f + 1
            if e - s >= min_words:
                found.append((s, e, t, f, equal + e - s))
            todo += [(low, s), (e, high)]
    return found


def _diagonal_partners(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
    """For each word of ``a`` the place of the equal word ``shift`` further in ``b``, or -1."""
    at = np.arange(len(a)) + shift
    inside = (at >= 0) & (at < len(b))
    return np.where(inside & (b[np.clip(at, 0, len(b) - 1)] == a), at, -1)


def _run_partners(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Partners of ``a``'s words in ``b`` through runs found once in each, in rising order."""
    runs = []
    for x in (a, b):
        run = np.zeros(len(x) - ALIGN_WORDS + 1, np.uint64)
        for k in range(ALIGN_WORDS):
            run = run * np.uint64(31) + x[k : k + len(run)]
        value, at, count = np.unique(run, return_index=True, return_counts=True)
        runs.append((value[count == 1], at[count == 1]))
    _, i, j = np.intersect1d(runs[0][0], runs[1][0], assume_unique=True, return_indices=True)
    partner = np.full(len(a), -1)
    if len(i):
        i, j = runs[0][1][i], runs[1][1][j]
        order = np.argsort(i)
        i, j = i[order], j[order]
        i, j = (x[_longest_rise(j)] for x in (i, j))
        for k in range(ALIGN_WORDS):
            partner[i + k] = j + k
    return partner


def _longest_rise(values: np.ndarray) -> np.ndarray:
    """Positions of a longest strictly rising subsequence."""
    if (np.diff(values) > 0).all():
        return np.arange(len(values))
    tails, ends, before = [], [], []
    for i, v in enumerate(values.tolist()):
        k = bisect_left(tails, v)
        before.append(ends[k - 1] if k else -1)
        tails[k : k + 1], ends[k : k + 1] = [v], [i]
    out, i = [], ends[-1]
    while i >= 0:
        out.append(i)
        i = before[i]
    return np.array(out[::-1])


def slice_words(pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes and byte places of words in each slice, which may begin or end inside a character."""
    leads = [next((k for k in range(min(4, len(piece))) if piece[k] & 0xC0 != 0x80), 0) for piece in pieces]
    # One call for all slices: each is far too short to be worth a call of its own.
    words = split_words(pa.array([piece[lead:].decode("utf-8", "ignore") for piece, lead in zip(pieces, leads, strict=True)], pa.string()))
    for lead, i, j in zip(leads, words.first[:-1], words.first[1:], strict=True):
        yield words.hash[i:j], words.start[i:j] + lead, words.end[i:j] + lead


def shared_places(docs: DataFrame) -> DataFrame:
    """``row_hash, at`` of each seed that several texts hold, and ``other_row, other_at`` in the one that represents them."""
    found = seeds(docs)
    first_row = F.when(F.col("is_first"), F.col("row_hash"))
    shared = found.groupBy("seed").agg(F.min("row_hash").alias("other_row"), F.max("row_hash").alias("last_row"), F.min_by("at", first_row).alias("other_at"))
    shared = shared.where("other_row != last_row").drop("last_row")
    return found.select("seed", "row_hash", "at", "pair").join(shared, "seed").drop("seed")


def paired_places(places: DataFrame) -> DataFrame:
    """Places of :func:`shared_places` whose pair has another representative than the seed alone."""
    # All places of a pair have one seed, hence one representative of that seed.
    row = F.struct("row_hash", "at")
    pairs = places.where("pair IS NOT NULL").groupBy("pair").agg(F.min(row).alias("first"), F.max("row_hash").alias("last_row"), F.min("other_row").alias("seed_row"))
    pairs = pairs.where("first.row_hash != last_row AND first.row_hash != seed_row")
    return places.select("pair", "row_hash", "at").join(pairs.select("pair", F.col("first.row_hash").alias("other_row"), F.col("first.at").alias("other_at")), "pair").drop("pair")


def chains_between(places: DataFrame) -> DataFrame:
    """``row_hash, other_row, start, last, other_start, other_last`` of each chain of two or more matches, or a paired one.

    ``is_extra`` marks chains that single seeds alone would not make.
    """

    def chain(batches):
        for table in sorted_groups(batches, ["row_hash", "other_row"]):
            at, other, paired = (table[c].to_numpy() for c in ("at", "other_at", "is_paired"))
            if len(at) < 2 and not paired.any():
                continue
            enough = set(zip(at[paired].tolist(), other[paired].tolist(), strict=True))
            found = [c for c in chain_matches(at, other) if c[4] > 1 or (c[0], c[2]) in enough]
            single = np.sort(at[~paired])
            extra = [int(np.searchsorted(single, c[1], "right") - np.searchsorted(single, c[0])) < 2 for c in found]
            keys = [pa.array([table[c][0].as_py()] * len(found), pa.int64()) for c in ("row_hash", "other_row")]
            places = [pa.array([c[k] for c in found], pa.int32()) for k in range(4)]
            yield pa.RecordBatch.from_arrays([*keys, *places, pa.array(extra, pa.bool_())], names)

    names = ["row_hash", "other_row", "start", "last", "other_start", "other_last", "is_extra"]
    matches = places.select("row_hash", "at", "other_row", "other_at", F.lit(False).alias("is_paired"))
    return (
        matches.union(paired_places(places).select("row_hash", "at", "other_row", "other_at", F.lit(True)))
        .where("row_hash != other_row")
        .repartition("row_hash", "other_row")
        .sortWithinPartitions("row_hash", "other_row")
        .mapInArrow(chain, "row_hash long, other_row long, start int, last int, other_start int, other_last int, is_extra boolean")
    )


def open_runs(start: np.ndarray, end: np.ndarray, shared: list[int], spans: list[dict], min_words: int) -> np.ndarray:
    """First words of the runs of ``min_words`` that another text may hold and no span covers.

    Equal runs choose equal seeds in every window that lies inside them, so a run with
    a window without ``shared`` seeds occurs in no other text.
    """
    count = len(start) - min_words + 1
    if count < 1:
        return np.zeros(0, np.int64)
    is_open = np.ones(count, bool)
    windows = min_words - SEED_WORDS - WINDOW + 2
    if windows > 0:
        held = np.zeros(len(start) - SEED_WORDS + 2, np.int64)
        held[np.searchsorted(start, shared) + 1] = 1
        held = np.cumsum(held)
        filled = np.concatenate(([0], np.cumsum(held[WINDOW:] > held[:-WINDOW])))
        is_open = filled[windows:] - filled[:-windows] == windows
    for span in spans:
        low, high = np.searchsorted(start, span["start_byte"]), np.searchsorted(end, span["end_byte"], side="right")
        is_open[low : max(low, high - min_words + 1)] = False
    return np.flatnonzero(is_open)


def hashed_runs(docs: DataFrame, places: DataFrame, passages: DataFrame, min_words: int) -> DataFrame:
    """``run`` (hash of its words), ``row_hash, word, at, end`` of the runs that :func:`open_runs` finds."""

    def find(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words = split_words(rows["text"])
                chosen = []
                for i, j, shared, spans in zip(words.first[:-1], words.first[1:], rows["shared"].to_pylist(), rows["spans"].to_pylist(), strict=True):
                    chosen.append(open_runs(words.start[i:j], words.end[i:j], shared or [], spans or [], min_words))
                owner = np.repeat(np.arange(len(rows)), [len(c) for c in chosen])
                place = np.concatenate(chosen)
                word = place + words.first[owner]
                run = np.zeros(len(word), np.uint64)
                for k in range(min_words):
                    run = run * np.uint64(0x9E3779B97F4A7C15) + words.hash[word + k]
                numbers = [place, words.start[word], words.end[word + min_words - 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(run).view(np.int64)), rows["row_hash"].take(pa.array(owner)), *(pa.array(x.astype(np.int32)) for x in numbers)],
                    ["run", "row_hash", "word", "at", "end"],
                )

    shared = places.groupBy("row_hash").agg(F.collect_set("at").alias("shared"))
    spans = passages.groupBy("row_hash").agg(F.collect_set(F.struct("start_byte", "end_byte")).alias("spans"))
    # Runs shorter than a window of seeds may be shared without any shared seed.
    kind = "inner" if min_words >= SEED_WORDS + WINDOW - 1 else "left"
    texts = docs.select("row_hash", "text").join(shared.join(spans, "row_hash", "left"), "row_hash", kind)
    return texts.mapInArrow(find, "run long, row_hash long, word int, at int, end int")


def equal_passages(docs: DataFrame, places: DataFrame, passages: DataFrame, min_words: int) -> DataFrame:
    """Equal passages that ``passages`` leaves in more than one text, in the same columns."""

    def join_runs(batches):
        for table in sorted_groups(batches, ["row_hash", "other_row"]):
            word, other = (table[c].to_numpy().astype(np.int64) for c in ("word", "other_word"))
            order = np.lexsort((word, word - other))
            word, shift = word[order], (word - other)[order]
            # Runs that overlap or touch at the same distance in both texts are one passage.
            cut = np.flatnonzero((np.diff(shift) != 0) | (np.diff(word) > min_words)) + 1
            first, last = np.concatenate(([0], cut)), np.concatenate((cut, [len(word)])) - 1
            head, tail = table.take(pa.array(order[first])).combine_chunks(), table.take(pa.array(order[last])).combine_chunks()
            columns = [head["row_hash"], head["other_row"], head["at"], tail["end"], head["other_at"], tail["other_end"], pa.chunked_array([pa.array((word[last] - word[first] + min_words).astype(np.int32))])]
            yield from pa.Table.from_arrays(columns, names).to_batches()

    names = ["row_hash", "other_row", "start_byte", "end_byte", "other_start_byte", "other_end_byte", "n_words"]
    runs = written(hashed_runs(docs, places, passages, min_words), "runs")
    several = runs.groupBy("run").agg(F.min("row_hash").alias("other_row"), F.max("row_hash").alias("last_row")).where("other_row != last_row").drop("last_row")
    held = written(runs.join(several, "run"), "equal-runs")
    place = F.min(F.struct("word", "at", "end")).alias("place")
    others = held.where("row_hash = other_row").groupBy("run").agg(place).select("run", *(F.col("place")[c].alias(f"other_{c}") for c in ("word", "at", "end")))
    found = (
        held.where("row_hash != other_row")
        .join(others, "run")
        .drop("run")
        .repartition("row_hash", "other_row")
        .sortWithinPartitions("row_hash", "other_row")
        .mapInArrow(join_runs, "row_hash long, other_row long, start_byte int, end_byte int, other_start_byte int, other_end_byte int, n_words int")
    )
    ids = docs.select("doc_id", *ROW_KEY).distinct()
    other_ids = ids.select(F.col("row_hash").alias("other_row"), F.col("doc_id").alias("other_doc_id"))
    return found.join(ids, "row_hash").join(other_ids, "other_row").withColumn("n_equal", F.col("n_words")).select(passages.columns)


def without_covered_extras(passages: DataFrame) -> DataFrame:
    """Passages without those of extra partners that lie inside another passage of the same text."""
    extras, usual = passages.where("is_extra"), passages.where("NOT is_extra")
    spans = usual.join(extras.select("row_hash").distinct(), "row_hash", "left_semi").groupBy("row_hash").agg(F.collect_set(F.struct("start_byte", "end_byte")).alias("spans"))
    covered = F.exists("spans", lambda s: (s["start_byte"] <= F.col("start_byte")) & (s["end_byte"] >= F.col("end_byte")))
    kept = extras.join(spans, "row_hash", "left").where(~F.coalesce(covered, F.lit(False)))
    return usual.union(kept.select(usual.columns)).drop("is_extra")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of ``min_words`` or more that a text shares with the one that represents them.

    ``doc_id, start_byte, end_byte, other_doc_id, other_start_byte, other_end_byte,
    n_words, n_equal`` and the row's key; places are byte offsets in the UTF-8 text.
    Every text that holds a repeated passage has a row, except the one text (chosen by
    hash) that the others are compared with. Words are compared without case and
    punctuation. Rows equal in id and text count as one text; NULL and short texts have
    no passages; other columns are ignored.
    """
    keyed = with_row_key(docs.select("doc_id", "text"))
    places = written(shared_places(keyed), "places")
    chains = written(chains_between(places).withColumn("chain", F.xxhash64("row_hash", "other_row", "start", "other_start")), "chains")

    def reach(row: str, start: str, last: str, side: bool) -> DataFrame:
        begin = F.greatest(F.col(start) - MARGIN_BYTES, F.lit(0))
        return chains.select(F.col(row).alias("row_hash"), "chain", "is_extra", F.lit(side).alias("is_other"), begin.alias("begin"), F.col(start).alias("match"), (F.col(last) + MARGIN_BYTES - begin).alias("size"))

    wanted = reach("row_hash", "start", "last", False).union(reach("other_row", "other_start", "other_last", True))
    piece = F.substring(F.col("text").cast("binary"), F.col("begin") + 1, F.col("size"))
    slices = keyed.join(wanted, "row_hash").select("chain", "is_extra", "is_other", "doc_id", *ROW_KEY, "begin", "match", piece.alias("piece"))

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def compare(batches):
        # Rows equal in id and text are one.
        chains = ({r["is_other"]: r for r in table.to_pylist()} for table in sorted_groups(batches, ["chain"]))
        whole = ((sides[False], sides[True]) for sides in chains if len(sides) == 2)
        while some := list(islice(whole, CHAINS_AT_ONCE)):
            yield from compare_some(some)

    def compare_some(chains):
        rows = []
        words = slice_words([side["piece"] for sides in chains for side in sides])
        for (mine, other), (a, a_start, a_end), (b, b_start, b_end) in zip(chains, words, words, strict=True):
            anchor = tuple(int(np.searchsorted(x, r["match"] - r["begin"])) for x, r in ((a_start, mine), (b_start, other)))
            found = [
                {
                    **{k: mine[k] for k in ("doc_id", *ROW_KEY)},
                    "start_byte": mine["begin"] + int(a_start[s]),
                    "end_byte": mine["begin"] + int(a_end[e - 1]),
                    "other_doc_id": other["doc_id"],
                    "other_start_byte": other["begin"] + int(b_start[t]),
                    "other_end_byte": other["begin"] + int(b_end[f - 1]),
                    "n_words": e - s,
                    "n_equal": n,
                    "is_extra": mine["is_extra"],
                }
                for s, e, t, f, n in align(a, b, anchor, min_words)
            ]
            rows += found
        if rows:
            types = {"doc_id": id_type, "other_doc_id": id_type, "row_hash": pa.int64(), "is_extra": pa.bool_()}
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], types.get(k, pa.int32())) for k in rows[0]], list(rows[0]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, row_hash long, row_bytes int, start_byte int, end_byte int, other_doc_id {kind}, other_start_byte int, other_end_byte int, n_words int, n_equal int, is_extra boolean"
    found = slices.repartition("chain").sortWithinPartitions("chain").mapInArrow(compare, columns)
    found = without_covered_extras(written(found.dropDuplicates([*ROW_KEY, "start_byte", "end_byte", "other_doc_id"]), "aligned-passages"))
    return found.union(equal_passages(keyed, places, found, min_words))


def cut_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with each repeated passage left in one text only; ``n_chars`` follows the text.

    Every row and column is kept; a text that was nothing but repeats ends up empty.
    """
    found = written(repeated_passages(docs, min_words), "passages")
    spans = found.groupBy(*ROW_KEY).agg(F.array_sort(F.collect_set(F.struct("start_byte", "end_byte"))).alias("spans"))
    body = F.col("text").cast("binary")
    # Keep what lies between the spans, which may overlap: (bytes kept so far, end of the last span).
    state = F.struct(F.lit("").cast("binary").alias("kept"), F.lit(0).alias("at"))
    cut = F.aggregate(
        "spans",
        state,
        lambda s, x: F.struct(
            F.concat(s["kept"], F.substring(body, s["at"] + 1, F.greatest(x["start_byte"] - s["at"], F.lit(0)))).alias("kept"),
            F.greatest(s["at"], x["end_byte"]).alias("at"),
        ),
        lambda s: F.concat(s["kept"], F.substring(body, s["at"] + 1, F.octet_length("text"))).cast("string"),
    )
    own = [c for c in ("doc_id", "text", "n_chars") if c in docs.columns]
    kept = with_row_key(set_aside(docs, *own)).join(spans, ROW_KEY, "left").withColumn("text", F.when(F.isnull("spans"), F.col("text")).otherwise(cut))
    if "n_chars" in own:
        kept = kept.withColumn("n_chars", F.when(F.isnull("spans"), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return put_back(kept, docs.columns, *own)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).drop(*ROW_KEY)
