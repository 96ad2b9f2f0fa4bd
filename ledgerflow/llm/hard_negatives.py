"""Hard negatives of anchor vectors, found through summaries of their segments.

A hard negative carries another label than its anchor and still scores close to one of
the anchor's positives. Every vector is cut into segments, and each segment is known by
its mean and its deviation, the length of what the mean leaves over. For two segments of
``w`` components, ``w`` times the product of the means, plus or minus the product of the
deviations, bounds their inner product. Few wide segments rule out most rows, narrower
ones rule out more of what is left, and only rows that could still be among the best are
scored exactly.

All rows are dealt into blocks that fit a task, and every block sees every anchor; only
its best few rows for each anchor leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import matrix

SEGMENTS = (2, 8, 32)
POSITIVES = 5
NEGATIVES = 10
SHARE = (30, 90)
MIN_BLOCK_ROWS = 4096
MAX_BLOCK_ROWS = 65_536
BLOCKS = 64
QUERIES_AT_ONCE = 128

POSITIVE = "struct<score:double,id:long>"
FOUND = f"anchor_id long, anchor_hash long, positive {POSITIVE}, id long, score double"


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean (times the root of the width) and deviation of every segment of every vector."""
    width = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), segments * width))
    padded[:, : vectors.shape[1]] = vectors
    parts = padded.reshape(len(vectors), segments, width)
    means = parts.mean(2)
    # The small addition outweighs any rounding, so bounds never cut off a true score.
    deviations = np.linalg.norm(parts - means[:, :, None], axis=2) + 1e-6 * np.linalg.norm(parts, axis=2)
    return means * width**0.5, deviations


def possible_rows(queries: np.ndarray, levels: list, allowed: np.ndarray, widest: tuple, narrowest: tuple, count: int) -> np.ndarray:
    """Which ``allowed`` rows may be among each query's ``count`` best.

    Scores outside the ``widest`` range never count, those inside the ``narrowest`` always
    do. ``levels`` holds the rows' :func:`summaries` from few segments to many.
    """
    allowed = allowed.copy()
    left = np.flatnonzero(allowed.any(0))
    for means, deviations in levels:
        if not len(left):
            break
        query_means, query_deviations = summaries(queries, means.shape[1])
        middle = query_means @ means[left].T
        spread = query_deviations @ deviations[left].T
        least, most = middle - spread, middle + spread
        ok = allowed[:, left] & (most >= widest[0][:, None]) & (least <= widest[1][:, None])
        if len(left) > count:
            # So many rows score at least this much that anything surely below it is out.
            sure = np.where(ok & (least >= narrowest[0][:, None]) & (most <= narrowest[1][:, None]), least, -np.inf)
            ok &= most >= np.partition(sure, len(left) - count, axis=1)[:, len(left) - count, None]
        allowed[:, left] = ok
        left = left[ok.any(0)]
    return allowed


def best_rows(queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, levels: list, allowed: np.ndarray, positives: np.ndarray | None, share: tuple[float, float], count: int):
    """Query, positive, row and score of the ``count`` best rows; ties go to the smaller id.

    With ``positives``, the scores of each query's positives (NaN: none), every positive has
    its own best rows, whose scores lie between the two percentages of ``share`` of its score.
    """
    unlimited = np.full(len(queries), np.inf)
    widest = narrowest = -unlimited, unlimited
    if positives is not None:
        low, high, slack = share[0] / 100 * positives, share[1] / 100 * positives, 1e-9 * np.abs(positives)
        widest = np.nanmin(low - slack, 1), np.nanmax(high + slack, 1)
        narrowest = np.nanmax(low + slack, 1), np.nanmin(high - slack, 1)
    left = possible_rows(queries, levels, allowed, widest, narrowest, count)
    some = np.flatnonzero(left.any(0))
    scores = np.where(left[:, some], queries @ rows[some].T, -np.inf)
    found = []
    for slot in range(1 if positives is None else positives.shape[1]):
        ranked = scores
        if positives is not None:
            positive = positives[:, slot, None]
            ranked = np.where((share[0] * positive <= 100 * scores) & (100 * scores <= share[1] * positive), scores, -np.inf)
        least = np.partition(ranked, len(some) - count, axis=1)[:, len(some) - count, None] if len(some) > count else -np.inf
        query, column = np.nonzero((ranked >= least) & (ranked > -np.inf))
        score, row = ranked[query, column], some[column]
        order = np.lexsort((ids[row], -score, query))
        first = np.searchsorted(query, np.arange(len(queries)))
        order = order[np.arange(len(query)) - first[query] < count]
        found.append((query[order], np.full(len(order), slot), row[order], score[order]))
    return [np.concatenate(parts) for parts in zip(*found, strict=True)]


def _best_of_blocks(negatives: bool, share: tuple[float, float], count: int):
    """Task that reads blocks of rows, each followed by all queries, and keeps every query's best rows of the block."""

    def search(batches):
        block, held, index = None, [], None
        for batch in batches:
            blocks, is_query = batch["block"].to_numpy(), batch["is_query"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for i, j in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if i == j:
                    continue
                part = batch.slice(i, j - i)
                if blocks[i] != block:
                    block, held, index = blocks[i], [], None
                if not is_query[i]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if index is None:
                    rows = pa.Table.from_batches(held)
                    width = max(part["width"][0].as_py(), 1)
                    vectors = matrix(rows["vector"], width)
                    index = vectors, rows["id"].to_numpy(), rows["label"].to_numpy(), [summaries(vectors, s) for s in SEGMENTS if s < width]
                    held = [part]
                for k in range(0, len(part), QUERIES_AT_ONCE):
                    yield _answers(part.slice(k, QUERIES_AT_ONCE), *index, negatives, share, count)

    return search


def _answers(queries: pa.RecordBatch, vectors, ids, labels, levels, negatives: bool, share, count: int) -> pa.RecordBatch:
    wanted = matrix(queries["vector"], vectors.shape[1])
    same = queries["label"].to_numpy()[:, None] == labels[None, :]
    if not negatives:
        others = queries["id"].to_numpy()[:, None] != ids[None, :]
        query, _, row, score = best_rows(wanted, vectors, ids, levels, same & others, None, share, count)
        positive = pa.nulls(len(query), pa.struct([("score", pa.float64()), ("id", pa.int64())]))
    else:
        lists = queries["positives"]
        first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        owner = np.repeat(np.arange(len(queries)), np.diff(first))
        scores = np.full((len(queries), np.diff(first).max()), np.nan)
        scores[owner, np.arange(len(owner)) - first[owner]] = lists.flatten().field("score").to_numpy()
        query, slot, row, score = best_rows(wanted, vectors, ids, levels, ~same, scores, share, count)
        positive = lists.flatten().take(pa.array(first[query] + slot))
    return pa.RecordBatch.from_arrays([queries["id"].take(pa.array(query)), queries["hash"].take(pa.array(query)), positive, pa.array(ids[row]), pa.array(score)], ["anchor_id", "anchor_hash", "positive", "id", "score"])


def _search(rows: DataFrame, queries: DataFrame, blocks: int, negatives: bool, share: tuple[float, float], count: int) -> DataFrame:
    """The best rows for every query among all rows, with their ``rank`` from 1."""
    columns = ["block", "is_query", "id", "hash", "label", "width", "vector", "positives"]
    none = {"hash": F.lit(None).cast("long"), "positives": F.lit(None).cast(f"array<{POSITIVE}>")}
    dealt = rows.withColumns({"block": F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).cast("int"), "is_query": F.lit(False), **none})
    asked = queries.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "is_query": F.lit(True)})
    both = dealt.select(columns).union(asked.select(columns)).repartition(blocks, "block").sortWithinPartitions("block", "is_query")
    found = both.mapInArrow(_best_of_blocks(negatives, share, count), FOUND)
    order = Window.partitionBy("anchor_id", "anchor_hash", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    share: tuple[float, float] = SHARE,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; the score of two rows is the
    inner product of their embeddings in double precision. An anchor's positives are its
    ``positives`` best other rows of the same label. For each of them, the ``negatives``
    best rows of other labels follow whose score lies between the two percentages of
    ``share`` of the positive's score, both included. Ties go to the smaller ``vec_id``.

    Rows take no part if their id, label or vector is NULL or a component is NULL or not
    finite. A shorter vector counts as filled with zeros. Repeated rows count as rows of
    their own, but repeated anchors are asked for once, and no row with the anchor's id is
    its positive. An anchor without positives or negatives has no rows; so has an empty
    table. Other columns are ignored.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    count, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    blocks = -(-max(count, 1) // min(max(count // BLOCKS, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS))
    kept = vectors.where(usable)
    rows = kept.select(F.col("vec_id").cast("long").alias("id"), F.xxhash64("label").alias("label"), F.lit(width).alias("width"), numbers.alias("vector"))
    anchors = (
        kept.where(is_anchor)
        .select(F.col("vec_id").cast("long").alias("id"), F.xxhash64("label", numbers).alias("hash"), F.xxhash64("label").alias("label"), F.lit(width).alias("width"), numbers.alias("vector"))
        .dropDuplicates(["id", "hash"])
    )
    best = _search(rows, anchors.withColumn("positives", F.lit(None).cast(f"array<{POSITIVE}>")), blocks, False, share, positives)
    lists = best.groupBy(F.col("anchor_id").alias("id"), F.col("anchor_hash").alias("hash")).agg(F.collect_list(F.struct("score", "id")).alias("positives"))
    found = _search(rows, anchors.join(lists, ["id", "hash"]), blocks, True, share, negatives)
    return found.select("anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
