"""Fixed numbers of shards of nearly equal bytes, with equal texts kept together.

Groups of equal texts can't be divided. Best-fit-decreasing packing takes them by
falling size and puts each into the shard with the tightest remaining capacity that
still holds it; the capacity is the smallest at which all shards suffice.

Only groups above a fixed share of all bytes are packed one by one. Smaller ones are
first poured into a fixed number of hashed lots, so the packing step sees a bounded
number of items at any corpus size, and a lot is as small as the groups left whole.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import new_run_dir

SHARDS = 40
LOTS_PER_SHARD = 250
SLOT_ROWS = 100_000


def best_fit(sizes: list[int], capacity: int, shards: int) -> list[int] | None:
    """Shard of each size (given in falling order), or None if they don't fit."""
    free = [(capacity, i) for i in range(shards)]  # sorted by remaining capacity
    placed = []
    for size in sizes:
        at = bisect_left(free, (size, -1))
        if at == len(free):
            return None
        room, shard = free.pop(at)
        insort(free, (room - size, shard))
        placed.append(shard)
    return placed


def pack_equal(items: list[tuple[int, object]], shards: int) -> dict[object, int]:
    """Shard of each (size, name): items above an equal share stand alone, the rest fill up evenly."""
    items = sorted(items, key=lambda x: (-x[0], str(x[1])))
    out, total = {}, sum(size for size, _ in items)
    while items and len(out) < shards - 1 and items[0][0] * (shards - len(out)) > total:
        total -= items[0][0]
        out[items.pop(0)[1]] = len(out)
    alone, rest = len(out), shards - len(out)
    sizes = [size for size, _ in items]
    low, high = -(-total // rest), total
    while low < high:
        capacity = (low + high) // 2
        low, high = (low, capacity) if best_fit(sizes, capacity, rest) else (capacity + 1, high)
    placed = best_fit(sizes, high, rest) or []
    return out | {name: alone + shard for (_, name), shard in zip(items, placed, strict=True)}


def assign_shards(docs: DataFrame, shards: int = SHARDS, slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Shard and gapless slot of every row: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 16 for its record; a NULL text counts as
    empty. Every input row is returned, repeated and NULL ids included. A group of
    equal texts larger than an equal share gets a shard of its own. An empty table
    gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    lots = shards * LOTS_PER_SHARD
    path = new_run_dir(spark, "shard-sizes")
    # The written table fixes each row's number, so every later job sees the same rows.
    docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(path)
    rows = spark.read.parquet(path)

    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    lot = F.pmod(F.xxhash64("digest"), F.lit(lots))
    # At most `lots` groups can exceed this share of all bytes.
    item = F.when(F.col("bytes") * lots > total, F.struct(F.lit(-1).cast("long").alias("lot"), "digest")).otherwise(
        F.struct(lot.alias("lot"), F.lit(None).cast("binary").alias("digest"))
    )
    items = groups.groupBy(item.alias("item")).agg(F.sum("bytes").alias("bytes")).collect()
    names = [(r.item.lot, bytes(r.item.digest) if r.item.digest is not None else None) for r in items]
    placed = pack_equal([(r.bytes, name) for r, name in zip(items, names, strict=True)], shards)

    # Both tables have at most `lots` rows.
    alone = spark.createDataFrame([(d, s) for (_, d), s in placed.items() if d is not None], "digest binary, own_shard int")
    poured = spark.createDataFrame([(i, s) for (i, d), s in placed.items() if d is None], "lot long, lot_shard int")
    found = (
        rows.withColumn("lot", lot)
        .join(F.broadcast(alone), "digest", "left")
        .join(F.broadcast(poured), "lot", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "lot_shard").alias("shard"), "row")
        .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(count // slot_rows + 1)).cast("int"))
    )
    parts = found.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "part").orderBy("row")
    return (
        found.join(parts, ["shard", "part"])
        .withColumn("slot", F.col("before") + F.row_number().over(within) - 1)
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes; ``grown_shard`` is only for laws that allow growth."""
    found = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
