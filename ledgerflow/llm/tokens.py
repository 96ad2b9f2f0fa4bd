"""Byte-pair encoding of whole texts, and decoding back.

Texts of ordinary length are encoded where they are read. A very long text is cut
into pieces that any number of tasks encode in parallel. Cuts fall between words
where the text has any; a run that the tokenizer's pattern can't split (one word of
a million letters, say) is cut anywhere, its blocks are encoded apart, and pairs of
neighbours are joined level by level: a window around each join is encoded again,
and widened until its outermost tokens are those that both sides already have. Two
neighbouring tokens of a byte-pair encoding depend on nothing but each other, so the
joined list then equals the encoding of the whole run.

Encodings equal those of the ``tokenizers`` library for the same file, without added
special tokens: a special token's own text in the input becomes that token.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER_FILE = "byte_bpe_50k.json"
# The split pattern of byte-level tokenizer files with "use_regex".
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT_BYTES = 1 << 16
BLOCK_BYTES = 1 << 14
_WORD_GAP = regex.compile(r"\S(?= \S)")
_PRETOKEN = regex.compile(PATTERN)


class Codec:
    """A byte-level BPE tokenizer file, encoding with tiktoken's faster core."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        if any(vocab[a + b] != 256 + i for i, (a, b) in enumerate(merges)):
            raise ValueError(f"{path}: token ids don't follow the order of merges")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in self.special}
        self.encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.core = self.encoding._core_bpe
        self.decimals = [str(i) for i in range(self.encoding.n_vocab)]

    def encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def encode_run(self, run: bytes) -> list[int]:
        """Tokens of bytes that the split pattern keeps together."""
        return self.core.encode_single_piece(run) if run else []

    def decode_bytes(self, ids: list[int]) -> bytes:
        return self.core.decode_bytes(ids)

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def join(self, left: list[int], right: list[int], width: int = 8) -> list[int]:
        """Tokens of two neighbouring stretches of one run, from the tokens of each."""
        while left and right:
            a, b = left[-width:], right[:width]
            window = self.encode_run(self.decode_bytes(a + b))
            if (len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1]):
                return left[: -len(a)] + window + right[len(b) :]
            width *= 2
        return left or right

    def join_all(self, blocks: list[list[int]]) -> list[int]:
        """Tokens of a run from those of its blocks, joining neighbours level by level."""
        while len(blocks) > 1:
            blocks = [self.join(blocks[i], blocks[i + 1]) if i + 1 < len(blocks) else blocks[i] for i in range(0, len(blocks), 2)]
        return blocks[0] if blocks else []

    def cut(self, text: str, size: int) -> Iterator[tuple[bool, bytes]]:
        """Pieces of about ``size`` characters: (is a block of an unsplit run, bytes)."""
        for part in regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]:
            at = 0
            while len(part) - at > size:
                gap = _WORD_GAP.search(part, at + size - 1, min(len(part), at + 2 * size))
                if gap:
                    yield False, part[at : gap.end()].encode()
                    at = gap.end()
                    continue
                start = at  # no gap between words: follow the pattern to the end of this stretch
                while at - start < size and (token := _PRETOKEN.match(part, at)):
                    if len(token[0]) > size:
                        if at > start:
                            yield False, part[start:at].encode()
                        run = token[0].encode()
                        yield from ((True, run[i : i + size]) for i in range(0, len(run), size))
                        yield False, b""  # ends the run
                        start = at = token.end()
                        break
                    at = token.end()
                if at > start:
                    # Trailing white space belongs with what follows it, so the cut goes before it.
                    cut = start + len(part[start:at].rstrip())
                    at = cut if start < cut < at else at
                    yield False, part[start:at].encode()
            if at < len(part):
                yield False, part[at:].encode()


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if printable, else the next from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The tokenizer of a file, loaded once for each Python process."""
    return Codec(path)


def tokenizer_path(path: str | None) -> str:
    """``path``, or the default file of the folder that ``TOKENIZER_DIR`` names in this process."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_columns(codec: Codec, ids: list[int]) -> tuple:
    """The real output: token ids and the text decoded from them."""
    return ids, codec.decode(ids)


def digest_columns(codec: Codec, ids: list[int]) -> tuple:
    """Count and digests of token ids and of the decoded text, where the tokens themselves aren't kept."""
    listed = ",".join([codec.decimals[i] for i in ids])
    decoded = codec.decode(ids).encode()
    return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()


OUTPUTS: dict[Callable, tuple[str, pa.DataType]] = {
    token_columns: ("ids array<int>, decoded string", pa.struct([("0", pa.list_(pa.int32())), ("1", pa.string())])),
    digest_columns: (
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        pa.struct([("0", pa.int64()), ("1", pa.string()), ("2", pa.string())]),
    ),
}


def encode_decode(
    docs: DataFrame, path: str | None = None, output: Callable = token_columns, long_bytes: int = LONG_TEXT_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode each row's whole ``text`` and decode it again: ``doc_id`` and the columns of ``output``.

    One row for each input row, repeated and NULL ids included; a NULL or empty text
    has no tokens. Other columns are ignored. Texts above ``long_bytes`` are cut into
    pieces of ``block_bytes``, each different long text once.
    """
    columns, kind = OUTPUTS[output]
    names = [c.split(" ")[0] for c in columns.split(", ")]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def table(results: list[tuple], key_name: str, keys: pa.Array) -> pa.RecordBatch:
        arrays = [pa.array([r[i] for r in results], f.type) for i, f in enumerate(kind)]
        return pa.RecordBatch.from_arrays([keys, *arrays], [key_name, *names])

    def whole(batches):
        own = codec(tokenizer_path(path))
        for batch in batches:
            for i in range(0, len(batch), 256):
                some = batch.slice(i, 256)
                yield table([output(own, own.encode(t)) for t in some["text"].to_pylist()], "doc_id", some["doc_id"])

    def pieces(batches):
        own = codec(tokenizer_path(path))
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), strict=True):
                cuts = list(own.cut(text, block_bytes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(cuts)), pa.array(range(len(cuts)), pa.int32()), pa.array([r for r, _ in cuts]), pa.array([b for _, b in cuts], pa.binary())],
                    ["key", "seq", "in_run", "piece"],
                )

    def encode_pieces(batches):
        own = codec(tokenizer_path(path))
        for batch in batches:
            ids = [own.encode_run(b) if r else own.encode(b.decode()) for r, b in zip(batch["in_run"].to_pylist(), batch["piece"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["seq"], batch["in_run"], pa.array(ids, pa.list_(pa.int32()))], ["key", "seq", "in_run", "part"])

    def join_pieces(batches):
        own = codec(tokenizer_path(path))
        for batch in batches:
            for key, parts in zip(batch["key"], batch["parts"], strict=True):
                ids, run = [], []
                for part in parts.as_py():
                    if part["in_run"]:
                        run.append(part["part"])
                    else:
                        ids += own.join_all(run) + part["part"]
                        run = []
                yield table([output(own, ids + own.join_all(run))], "key", pa.array([key.as_py()]))

    is_long = F.octet_length("text") > long_bytes
    short = rows.where(~is_long).mapInArrow(whole, f"doc_id {id_type}, {columns}")
    long = rows.where(is_long).select("doc_id", F.sha2("text", 256).alias("key"), "text")
    parts = (
        long.select("key", "text")
        .mapInArrow(pieces, "key string, seq int, in_run boolean, piece binary")
        .dropDuplicates(["key", "seq"])
        .mapInArrow(encode_pieces, "key string, seq int, in_run boolean, part array<int>")
    )
    joined = (
        parts.groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("seq", "in_run", "part"))).alias("parts"))
        .mapInArrow(join_pieces, f"key string, {columns}")
    )
    return short.unionByName(long.select("doc_id", "key").join(joined, "key").select("doc_id", *names))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's encoding and of the text decoded from it."""
    return encode_decode(spark.read.parquet(f"{data_dir}/documents.parquet"), output=digest_columns)
