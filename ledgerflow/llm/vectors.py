"""Near-duplicate embeddings through an index of nearest reference points.

A bounded sample of vectors serves as pivots. Every vector is described by its nearest
pivots in order, and filed in the inverted list of each. Vectors that share enough
pivots are compared exactly, once, in the list of the first pivot they share. Long
lists are compared in blocks, and only counts and one link for each vector leave a
task, so a vector that much of the table repeats makes no list of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.staging import sorted_groups, written

COSINE = 0.98
MIN_PIVOTS = 64
MAX_PIVOTS = 4096
NEAREST = 5
MIN_SHARED = 2
BLOCK_VECTORS = 1024


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of doubles, filled with zeros up to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = vectors.flatten().to_numpy()
    return out


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Each row times the power of two that brings its largest component near one.

    Cosines stay exactly the same, and lengths of very small or large vectors stay in range.
    """
    _, exponent = np.frexp(np.abs(vectors).max(1, keepdims=True, initial=0))
    return np.ldexp(vectors, -exponent)


def choose_pivots(usable: DataFrame) -> np.ndarray:
    """About the square root of the number of vectors, at most ``MAX_PIVOTS``, chosen by hash, all different; unit length."""
    count, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    hashed = usable.select("embedding", F.xxhash64("embedding").alias("hash"))
    # Copies of one vector would fill the places of several pivots.
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(int(np.clip(count**0.5, MIN_PIVOTS, MAX_PIVOTS)))
    some = hashed.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.first("embedding").alias("embedding")).orderBy("hash").collect()
    pivots = np.zeros((len(some), width))
    for i, row in enumerate(some):
        pivots[i, : len(row.embedding)] = row.embedding
    pivots = scaled(pivots)
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def compare_list(vectors: np.ndarray, pivots: np.ndarray, pivot: int, left: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector of a list, and the first vector it is linked with, through any others.

    Pairs with fewer shared pivots, or one that comes before this list's, are left out.
    """
    n = len(vectors)
    shared, earlier = np.zeros((n, n), np.int16), np.zeros((n, n), bool)
    for k in range(pivots.shape[1]):
        for m in range(pivots.shape[1]):
            same = pivots[:, k, None] == pivots[None, :, m]
            shared += same
            earlier |= same & (pivots[:, k, None] < pivot)
    lengths = np.linalg.norm(vectors, axis=1)
    near = (vectors @ vectors.T / (lengths[:, None] * lengths[None, :]) >= cosine) & (shared >= min(MIN_SHARED, pivots.shape[1])) & ~earlier
    if not left.all():
        near &= left[:, None] != left[None, :]
    np.fill_diagonal(near, False)
    head, before = np.arange(n), None
    while not np.array_equal(head, before):
        before, head = head, np.minimum(head, np.where(near, head[None, :], n).min(1))
    return near.sum(1), head


def linked_vectors(usable: DataFrame, pivots: np.ndarray, cosine: float) -> DataFrame:
    """``row, n_links, head`` of every vector with links, for each block pair of each list."""
    width, nearest = pivots.shape[1], min(NEAREST, len(pivots))

    def describe(batches):
        for batch in batches:
            for i in range(0, len(batch), 4096):
                some = batch.slice(i, 4096)
                order = np.argsort(-(scaled(matrix(some["embedding"], width)) @ pivots.T), axis=1, kind="stable")[:, :nearest]
                lists = pa.FixedSizeListArray.from_arrays(pa.array(order.ravel().astype(np.int32)), nearest).cast(pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*some.columns, lists], [*some.schema.names, "pivots"])

    def compare(batches):
        for table in sorted_groups(batches, ["list", "pair"]):
            if len(table) < 2:
                continue
            nearest_pivots = np.stack(table["pivots"].to_numpy())
            vectors = scaled(matrix(table["embedding"], len(table["embedding"][0])))
            links, head = compare_list(vectors, nearest_pivots, table["pivot"][0].as_py(), table["is_left"].to_numpy(), cosine)
            found = np.flatnonzero(links)
            rows = table["row"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(rows[found]), pa.array(links[found]), pa.array(rows[head[found]])], ["row", "n_links", "head"])

    described = usable.select("row", "label", "embedding").mapInArrow(describe, f"row long, label {usable.schema['label'].dataType.simpleString()}, embedding array<double>, pivots array<int>")
    filed = described.withColumn("pivot", F.explode("pivots")).withColumn("list", F.xxhash64("label", F.size("embedding"), "pivot"))
    sizes = filed.groupBy("list").agg(F.count("*").alias("n")).where("n > 1").select("list", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    pairs = (
        filed.join(sizes, "list")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "list",
            (F.least("block", "other") * F.col("blocks").cast("long") + F.greatest("block", "other")).alias("pair"),
            (F.col("block") <= F.col("other")).alias("is_left"),
            "pivot",
            "row",
            "pivots",
            "embedding",
        )
    )
    return pairs.repartition("list", "pair").sortWithinPartitions("list", "pair").mapInArrow(compare, "row long, n_links long, head long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors``.

    Two vectors are linked when their labels are equal, not NULL, and their cosine in
    double precision is ``cosine`` or more. ``component_id`` is the smallest ``vec_id``
    that links reach, ``kept`` marks rows that carry it. Vectors that are NULL, empty,
    zero or hold NULL or non-finite components, and vectors of different lengths, have
    no links. Repeated rows are vectors of their own. Other columns are ignored.
    """
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    usable = F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    # The written table fixes each row's number.
    rows = written(vectors.select("vec_id", "label", numbers.alias("embedding"), usable.alias("usable"), F.monotonically_increasing_id().alias("row")), "vectors")
    usable = rows.where("usable")
    pivots = choose_pivots(usable)
    if not len(pivots):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = written(linked_vectors(usable, pivots, cosine), "vector-links")
    groups = connected_components(links.select(F.col("row").alias("a"), F.col("head").alias("b")), "vector-groups")
    ids = rows.select("row", "vec_id")
    members = groups.join(ids, groups["node"] == ids["row"]).select("row", "component", "vec_id")
    names = members.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    members = members.join(names, "component").select("row", "component_id")
    found = ids.join(members, "row", "left").join(links.groupBy("row").agg(F.sum("n_links").alias("n_links")), "row", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
