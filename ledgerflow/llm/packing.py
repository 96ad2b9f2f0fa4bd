"""Training sequences of fixed length packed from whole documents.

A sequence holds at most one piece of each source and of each class of near copies,
so no example trains on copies or on one site alone. Pieces enter by falling size; each
goes into the fullest open sequence that still has room and holds neither its source
nor its class.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.near_duplicates import near_duplicate_classes
from ledgerflow.llm.staging import ROW_KEY, with_row_key
from ledgerflow.llm.words import text_buffer, text_slices

SEQUENCE_BYTES = 8192
WINDOW_PIECES = 4096
WINDOW_BYTES = 32 << 20


def cut_places(text: np.ndarray, size: int) -> list[int]:
    """Where pieces of at most ``size`` bytes begin and end, never inside a character."""
    places = [0]
    while len(text) - places[-1] > size:
        at = places[-1] + size
        while at > places[-1] + 1 and text[at] & 0xC0 == 0x80:
            at -= 1
        places.append(at)
    return [*places, len(text)]


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """Bin and offset of each piece.

    Open bins are ordered by remaining room. The search starts at the tightest bin that
    holds the piece and goes on to roomier ones until one is compatible.
    """

    def bits(values: list) -> list[int]:
        # Only a value that occurs twice can conflict.
        often = {v: 1 << i for i, (v, n) in enumerate(Counter(values).most_common()) if n > 1 and v is not None}
        return [often.get(v, 0) for v in values]

    source_bits, cluster_bits = bits(sources), bits(clusters)
    free: list[tuple[int, int]] = []
    held_sources, held_clusters = [], []
    placed = [(0, 0)] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size, source, cluster = sizes[i], source_bits[i], cluster_bits[i]
        for at in range(bisect_left(free, (size, -1)), len(free)):
            room, chosen = free[at]
            if not (held_sources[chosen] & source or held_clusters[chosen] & cluster):
                del free[at]
                break
        else:
            room, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        placed[i] = (chosen, capacity - room)
        held_sources[chosen] |= source
        held_clusters[chosen] |= cluster
        if room > size:
            insort(free, (room - size, chosen))
    return placed


def cut_pieces(docs: DataFrame, capacity: int, with_text: bool) -> DataFrame:
    """Pieces of every text with its source and near-duplicate class as ``cluster``; a piece leaves room for an end mark of one byte."""

    def cut(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                data, offsets = text_buffer(rows["text"])
                cuts = [cut_places(data[i:j], capacity - 1) for i, j in zip(offsets[:-1], offsets[1:], strict=True)]
                owner = pa.array(np.repeat(np.arange(len(rows)), [len(c) - 1 for c in cuts]))
                columns = {
                    **{n: rows[n].take(owner) for n in (*ROW_KEY, "doc_id", "source")},
                    "piece": pa.array([k for c in cuts for k in range(len(c) - 1)], pa.int32()),
                    "start_byte": pa.array([x for c in cuts for x in c[:-1]], pa.int32()),
                    "n_bytes": pa.array([y - x for c in cuts for x, y in zip(c[:-1], c[1:], strict=True)], pa.int32()),
                }
                if with_text:
                    pieces = [bytes(data[o + x : o + y]).decode() for o, c in zip(offsets, cuts, strict=False) for x, y in zip(c[:-1], c[1:], strict=True)]
                    columns["text"] = pa.array(pieces, pa.string())
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    types = {n: docs.schema[n].dataType.simpleString() for n in ("doc_id", "source")}
    columns = f"row_hash long, row_bytes int, doc_id {types['doc_id']}, source {types['source']}, piece int, start_byte int, n_bytes int"
    pieces = with_row_key(docs.select("doc_id", "source", "text")).mapInArrow(cut, columns + ", text string" * with_text)
    classes = near_duplicate_classes(docs).groupBy(*ROW_KEY).agg(F.max("class_key").alias("cluster"))
    return pieces.join(classes, ROW_KEY, "left").drop(*ROW_KEY)


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_BYTES, with_text: bool = False) -> DataFrame:
    """Every piece of every text with its ``sequence_id`` and ``offset``, and its text if asked for.

    Lengths are UTF-8 bytes plus one for an end mark after each piece. Longer texts are
    cut into full pieces and a rest. NULL and empty texts are pieces without bytes;
    NULL sources and texts without words conflict with nothing. Every input row is
    packed, repeated rows and NULL ids included; other columns are ignored.

    Pieces are dealt out by hash and packed in windows of a few thousand, which bounds
    memory at any corpus size and leaves a few bins of each window part empty.
    """

    def pack(batches):
        task, bins = TaskContext.get().partitionId(), 0
        held, rows, size = [], 0, 0

        def packed(held: list[pa.RecordBatch], bins: int) -> tuple[pa.RecordBatch, int]:
            table = pa.Table.from_batches(held).combine_chunks()
            sizes = (table["n_bytes"].to_numpy() + 1).tolist()
            placed = best_fit(sizes, table["source"].to_pylist(), table["cluster"].to_pylist(), capacity)
            ids = pa.array([(task << 40) + bins + b for b, _ in placed], pa.int64())
            table = table.drop_columns(["cluster"]).append_column("sequence_id", ids).append_column("offset", pa.array([o for _, o in placed], pa.int32()))
            return table.combine_chunks().to_batches()[0], bins + 1 + max(b for b, _ in placed)

        for batch in batches:
            for some in (batch.slice(i, 512) for i in range(0, len(batch), 512)):
                held, rows, size = [*held, some], rows + len(some), size + with_text * some.nbytes
                if rows >= WINDOW_PIECES or size >= WINDOW_BYTES:
                    found, bins = packed(held, bins)
                    yield found
                    held, rows, size = [], 0, 0
        if held:
            yield packed(held, bins)[0]

    pieces = cut_pieces(docs, capacity, with_text)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "cluster")
    # A fixed order makes a repeated task pack the same sequences.
    spot = F.xxhash64("doc_id", "piece", "cluster", "n_bytes")
    return pieces.withColumn("spot", spot).repartition("spot").sortWithinPartitions("spot").drop("spot").mapInArrow(pack, f"{columns}, sequence_id long, offset int")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 8192 bytes."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
