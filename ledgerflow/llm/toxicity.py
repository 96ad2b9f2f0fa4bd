"""Toxicity scores of whole texts from boosted trees over a few dense features.

Three models are learnt from labelled texts, each on rows of its own: a lexicon of
words and word beginnings that toxic texts use far more often than others, boosted
trees over densities of that lexicon and other signs of abuse, and an isotonic curve
that turns the trees' output into the share of toxic texts. Scores depend on the text
alone, so the corpus is scored in one pass without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import written
from ledgerflow.llm.words import Words, lower_bytes, mix, split_words, text_slices

MAX_LABELLED = 30_000
MAX_TERMS = 4_000
MIN_TOXIC_TEXTS = 4
MIN_LOG_ODDS = 2.0
STEM_BYTES = (4, 5, 6)
NEAR_WORDS = 5
SECOND_PERSON = """you your yours yourself u ur tu toi te ton ta tes vous votre vos du dich dir dein deine deiner
ihr euch euer eure tú ti tuyo usted ustedes vosotros vuestro vuestra""".split()
# Signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": "u"}
FEATURES = [
    "lexicon_density", "stem_density", "mean_weight", "top_weight", "hits", "near_second_person", "second_person_density",
    "capital_rate", "capital_word_rate", "punctuation_rate", "exclamation_rate", "mixed_word_rate", "disguised_hits", "log_words",
]


class Lexicon(NamedTuple):
    """Sorted hashes of words and word beginnings, and how much more often toxic texts use them (log odds)."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.terms):
            return np.zeros(len(terms))
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, self.weights[at], 0.0)


def beginnings(lowered: np.ndarray, offsets: np.ndarray, words: Words) -> list[np.ndarray]:
    """Hashes of each word's first bytes, for each length in ``STEM_BYTES``; 0 for words that aren't longer."""
    start = words.start + np.repeat(offsets[:-1], np.diff(words.first))
    size = words.end - words.start
    out, value = [], np.zeros(len(start), np.uint64)
    for k in range(max(STEM_BYTES)):
        value = value * np.uint64(257) + lowered[np.minimum(start + k, len(lowered) - 1)] if len(start) else value
        if k + 1 in STEM_BYTES:
            out.append(np.where(size > k + 1, mix(value + np.uint64(k + 1 << 56)), np.uint64(0)))
    return out


def text_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a NULL or empty text has zeros."""
    data, offsets, lowered = lower_bytes(texts)
    words = split_words(texts)
    rows, counts = len(texts), np.diff(words.first)
    owner = np.repeat(np.arange(rows), counts)
    letters = np.maximum(np.diff(offsets), 1)
    total = np.maximum(counts, 1)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, values, rows)

    def bytes_in(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets])

    whole = lexicon.weigh(words.hash)
    stems = np.max([lexicon.weigh(b) for b in beginnings(lowered, offsets, words)], axis=0)
    weight = np.maximum(whole, stems)
    top = np.zeros(rows)
    np.maximum.at(top, owner[weight > 0], weight[weight > 0])

    person = np.isin(words.hash, split_words(pa.array(SECOND_PERSON)).hash)
    before = np.concatenate(([0], np.cumsum(person)))
    at = np.arange(len(owner))
    low = np.maximum(at - NEAR_WORDS, words.first[:-1][owner])
    high = np.minimum(at + NEAR_WORDS + 1, words.first[1:][owner])
    near = (weight > 0) & (before[high] > before[low])

    begin = words.start + offsets[:-1][owner]
    capital = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    capitals, digits = (np.concatenate(([0], np.cumsum(x))) for x in (capital, digit))
    size = words.end - words.start
    in_word = [x[begin + size] - x[begin] for x in (capitals, digits)]

    plain = data.copy()
    for sign, letter in DISGUISES.items():
        plain[data == ord(sign)] = ord(letter)
    undone = np.zeros(rows)
    changed = np.flatnonzero(bytes_in(plain != data))
    if len(changed):
        bare = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(plain)).take(pa.array(changed))
        again = split_words(bare)
        _, bare_offsets, bare_lowered = lower_bytes(bare)
        hits = np.max([lexicon.weigh(x) for x in (again.hash, *beginnings(bare_lowered, bare_offsets, again))], axis=0) > 0
        undone[changed] = np.bincount(np.repeat(np.arange(len(changed)), np.diff(again.first)), hits, len(changed))
    hits = per_text(weight > 0)
    sign = (data > 32) & (data < 128) & ~capital & ~digit & ~((data >= 97) & (data <= 122))
    return np.column_stack(
        [
            per_text(whole > 0) / total, per_text(stems > 0) / total, per_text(weight) / total, top, hits, per_text(near), per_text(person) / total,
            bytes_in(capital) / letters, per_text((in_word[0] == size) & (size > 1)) / total, bytes_in(sign) / letters, bytes_in(data == 33) / letters,
            per_text((in_word[1] > 0) & (in_word[1] < size)) / total, np.maximum(undone - hits, 0), np.log1p(counts),
        ]
    )


def with_features(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without ``text``, with its dense ``features``."""
    names = [c for c in docs.columns if c != "text"]

    def compute(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                found = text_features(rows["text"], lexicon)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(FEATURES)).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(rows[n] for n in names), lists], [*names, "values"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(compute, f"{types}, values array<double>").withColumn("features", array_to_vector("values")).drop("values")


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Words and beginnings whose share of toxic texts stands out, from ``text`` and ``toxic``."""

    def terms(batches):
        for batch in batches:
            for rows in text_slices(batch, "text"):
                _, offsets, lowered = lower_bytes(rows["text"])
                words = split_words(rows["text"])
                owner = np.repeat(np.arange(len(rows)), np.diff(words.first)).astype(np.uint64)
                pairs = [np.stack([owner, t]) for t in (words.hash, *beginnings(lowered, offsets, words))]
                text, term = np.unique(np.concatenate(pairs, 1), axis=1)
                toxic = rows["toxic"].to_numpy(zero_copy_only=False)[text.astype(np.int64)]
                term, at = np.unique(term, return_inverse=True)
                counts = [np.bincount(at, toxic == k, len(term)).astype(np.int64) for k in (1, 0)]
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), *map(pa.array, counts)], ["term", "toxic", "clean"])

    totals = labelled.groupBy().agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    found = labelled.select("text", "toxic").mapInArrow(terms, "term long, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (totals[0] + 1)) - F.log((F.col("clean") + 0.5) / (totals[1] + 1))
    top = (
        found.where((F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("term") != 0))
        .withColumn("weight", odds)
        .where(F.col("weight") >= MIN_LOG_ODDS)
        .orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term")
        .limit(MAX_TERMS)
        .collect()
    )
    terms_found = np.array([r.term for r in top], np.int64).view(np.uint64)
    order = np.argsort(terms_found)
    return Lexicon(terms_found[order], np.array([r.weight for r in top])[order])


class ToxicityModel(NamedTuple):
    """What scoring needs; without both kinds of labels every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: Model | None = None
    curve: Model | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` without ``text``, with ``score`` from 0 to 1."""
        if self.trees is None:
            return docs.drop("text").withColumn("score", F.lit(self.base_rate))
        rated = self.trees.transform(with_features(docs, self.lexicon)).withColumn("rated", vector_to_array("probability")[1])
        names = [c for c in docs.columns if c != "text"]
        # A small share of the uncalibrated value keeps texts on one step of the curve in order.
        score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.98 * F.col("calibrated") + 0.02 * F.col("rated")))
        return self.curve.transform(rated).select(*names, score.alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1), at most ``max_labelled`` of them, chosen by hash.

    Equal texts count once. Labels that are NULL, or whose document is missing, are left out.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    # At most max_labelled rows of two numbers.
    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").where("text IS NOT NULL")
    texts = texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(10))).dropDuplicates(["text"]).drop("doc_id")
    texts = written(texts, "labelled")
    rows, toxic = texts.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    base_rate = toxic / rows if rows else 0.0
    lexicon = learn_lexicon(texts.where("part < 4"))
    rest = written(with_features(texts.where("part >= 4"), lexicon), "labelled-features")
    parts = [rest.where("part < 8"), rest.where("part >= 8")]
    if any(p.select("toxic").distinct().count() < 2 for p in parts):
        return ToxicityModel(base_rate)
    trees = GBTClassifier(labelCol="toxic", maxIter=30, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=4).fit(parts[0])
    rated = trees.transform(parts[1]).select(vector_to_array("probability")[1].alias("rated"), F.col("toxic").cast("double").alias("toxic"))
    curve = IsotonicRegression(featuresCol="rated", labelCol="toxic", predictionCol="calibrated").fit(rated)
    return ToxicityModel(base_rate, lexicon, trees, curve)


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, never used for learning; NULL ids aren't held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every row, learnt from labels of ids that aren't held out.

    ``predicted`` is 1 from a score of 0.5. NULL and empty texts are scored as texts
    without words. Repeated rows get equal scores; other columns are ignored.
    """
    model = fit_toxicity(docs, labels.where(~held_out()))
    scored = model.score(docs.select("doc_id", "text"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is below 0.5, columns unchanged."""
    model = fit_toxicity(docs, labels.where(~held_out()))
    carried = docs.withColumn("kept_row", F.struct(*docs.columns))
    return model.score(carried.select("kept_row", "text")).where("score < 0.5").select("kept_row.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
