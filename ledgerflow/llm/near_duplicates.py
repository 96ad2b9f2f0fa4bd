"""Texts whose word shingles overlap: a Jaccard join through a MinHash forest.

Each text's set of five-word shingles is sketched as one short signature for each of
several trees. Sorted, the signatures of a tree form a prefix trie in which similar
texts share long prefixes. The matched prefix starts at full length and is shortened
until the chance to meet a pair at the similarity threshold in at least one tree
reaches the target recall. Texts that meet are then compared exactly.

Texts with equal shingle sets are handled as one from the start, and groups of
candidates are compared in blocks, so a passage or template that a large part of the
corpus shares fills many small tasks instead of one, and no list of pairs is written.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.staging import ROW_KEY, first_of_each, put_back, set_aside, sorted_groups, with_row_key, written
from ledgerflow.llm.words import mix, shingles, split_words, text_slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 16
TREE_DEPTH = 8
RECALL = 0.999
BLOCK_SETS = 512


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = TREE_DEPTH) -> int:
    """Longest prefix that pairs at ``similarity`` share in at least one tree with probability ``recall``."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def text_sets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each text's different shingles, sorted; and all of them in one array with where each text begins."""
    hashes, first = shingles(split_words(texts), SHINGLE_WORDS)
    sets = [np.unique(hashes[i:j]) for i, j in zip(first[:-1], first[1:], strict=True)]
    begin = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)
    return sets, np.concatenate(sets) if sets else hashes, begin


def sketches(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``doc_id``, row key, ``set_id`` (NULL without words) and one trie prefix for each tree."""
    length = prefix_length(similarity, recall)
    factors = np.random.default_rng(8).integers(0, 1 << 63, (TREES, length), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    names = ["doc_id", *ROW_KEY]

    def sketch(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                _, flat, begin = text_sets(rows["text"])
                full = np.flatnonzero(np.diff(begin))
                at = begin[:-1][full]
                prefixes = np.zeros((len(full), TREES), np.uint64)
                ids = np.zeros((len(full), 2), np.uint64)
                if len(full):
                    folded = flat ^ (flat >> np.uint64(31))
                    for tree in range(TREES):
                        for factor in factors[tree]:
                            prefixes[:, tree] = mix(prefixes[:, tree] + np.minimum.reduceat(folded * factor, at))
                        prefixes[:, tree] = mix(prefixes[:, tree] + np.uint64(tree))
                    ids[:, 0] = np.add.reduceat(flat, at)
                    ids[:, 1] = np.add.reduceat(mix(flat + np.uint64(1)), at)
                set_ids = [None] * len(rows)
                tries = [None] * len(rows)
                for i, row in enumerate(full.tolist()):
                    set_ids[row], tries[row] = ids[i].tobytes(), prefixes[i].view(np.int64)
                arrays = [rows[n] for n in names]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(set_ids, pa.binary()), pa.array(tries, pa.list_(pa.int64()))], [*names, "set_id", "prefixes"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    keyed = with_row_key(docs.select("doc_id", "text"))
    return keyed.mapInArrow(sketch, f"doc_id {id_type}, row_hash long, row_bytes int, set_id binary, prefixes array<long>")


def count_links(sets: list[np.ndarray], copies: np.ndarray, left: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Texts linked with each set and the first set it is linked with, through any others.

    Sets on the left are compared with those on the right; with none on the right, all
    with each other.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets], np.float64)
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes.astype(np.int64))
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    column = np.cumsum(np.concatenate(([False], flat[1:] != flat[:-1])))
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    common = np.zeros((n, n))
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, (low, low + width))
        has = np.zeros((n, min(width, int(column[-1]) + 1 - low)), np.float32)
        has[owner[i:j], column[i:j] - low] = 1
        common += has @ has.T
    near = common * (1 + similarity) >= similarity * (sizes[:, None] + sizes[None, :]) - 1e-9
    if not left.all():
        near &= left[:, None] != left[None, :]
    np.fill_diagonal(near, False)
    links = near @ copies
    head, before = np.arange(n), None
    while not np.array_equal(head, before):
        before = head
        head = np.minimum(head, np.where(near, head[None, :], n).min(1))
    return links, head


def linked_sets(docs: DataFrame, sets: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """``set_id, n_links, head`` of every candidate set for each pair of blocks it is compared in."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    keys = (
        groups.withColumnRenamed("node", "set_id")
        .join(sizes, "component")
        .join(sets, "set_id")
        .select("set_id", "copies", "blocks", block.alias("block"), F.xxhash64("component").alias("group"), "first.row_hash", "first.row_bytes")
    )

    def as_sets(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sets, _, _ = text_sets(rows["text"])
                arrays = [rows[n] for n in names]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array([s.tobytes() for s in sets], pa.binary())], [*names, "shingles"])

    def compare(batches):
        for table in sorted_groups(batches, ["group", "pair"]):
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["shingles"]]
            links, head = count_links(sets, table["copies"].to_numpy(), table["is_left"].to_numpy(), similarity)
            ids = table["set_id"].combine_chunks()
            yield pa.RecordBatch.from_arrays([ids, pa.array(links, pa.int64()), ids.take(pa.array(head))], ["set_id", "n_links", "head"])

    names = ["set_id", "copies", "blocks", "block", "group"]
    texts = first_of_each(docs.select("doc_id", "text"), keys).select(*names, "text")
    found = texts.mapInArrow(as_sets, "set_id binary, copies long, blocks int, block int, group long, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = found.withColumn("other", other).select(
        "group",
        (F.least("block", "other") * F.col("blocks").cast("long") + F.greatest("block", "other")).alias("pair"),
        (F.col("block") <= F.col("other")).alias("is_left"),
        "set_id",
        "copies",
        "shingles",
    )
    return pairs.repartition("group", "pair").sortWithinPartitions("group", "pair").mapInArrow(compare, "set_id binary, n_links long, head binary")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and links of every row: ``doc_id, class_id, n_links, kept, class_key`` and its row key.

    Two texts are linked when their sets of five-word shingles have a Jaccard
    similarity of ``similarity`` or more (a text of fewer words is one shingle); a
    class is all that links reach, named by its smallest ``doc_id``. ``n_links`` counts
    the other rows linked directly, equal texts included. ``kept`` marks the first row
    of each class; rows equal in id and text are all marked, and count as one when rows
    are removed. NULL texts and texts without words are linked with nothing and kept.
    ``class_key`` tells classes apart even where ids are NULL or repeat; it is NULL for
    texts without words.
    Every input row is returned; other columns are ignored.
    """
    rows = written(sketches(docs, similarity, recall), "sketches")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *ROW_KEY)).alias("first")
    sets = written(rows.where("set_id IS NOT NULL").groupBy("set_id").agg(first, F.count("*").alias("copies"), F.first("prefixes").alias("prefixes")), "sets")

    leaves = sets.select("set_id", F.explode("prefixes").alias("prefix"))
    tops = leaves.groupBy("prefix").agg(F.min("set_id").alias("top"), F.count("*").alias("n")).where("n > 1")
    met = leaves.join(tops, "prefix").select(F.col("set_id").alias("a"), F.col("top").alias("b"))
    groups = connected_components(met, "candidates")

    links = written(linked_sets(docs, sets, groups, similarity), "links")
    classes = connected_components(links.select(F.col("set_id").alias("a"), F.col("head").alias("b")), "classes")
    known = (
        sets.select("set_id", "first", "copies")
        .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(links.groupBy("set_id").agg(F.sum("n_links").alias("linked")), "set_id", "left")
        .select("set_id", "first", F.coalesce("component", "set_id").alias("class"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    names = known.groupBy("class").agg(F.min("first").alias("class_first"))
    known = known.join(names, "class").select("set_id", "n_links", "class_first")
    is_first = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *ROW_KEY).eqNullSafe(F.col("class_first"))
    return rows.join(known, "set_id", "left").select(
        "doc_id",
        F.when(F.isnull("set_id"), F.col("doc_id")).otherwise(F.col("class_first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.isnull("set_id") | is_first).alias("kept"),
        F.when(F.isnotnull("set_id"), F.xxhash64("class_first")).alias("class_key"),
        *ROW_KEY,
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without all but the first of each near-duplicate class, columns unchanged."""
    classes = near_duplicate_classes(docs)
    kept = classes.where("kept").select(*ROW_KEY).distinct()
    return put_back(first_of_each(set_aside(docs, "doc_id", "text"), kept), docs.columns, "doc_id", "text")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("class_key", *ROW_KEY)
