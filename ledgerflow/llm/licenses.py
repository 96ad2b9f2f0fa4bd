"""Which known licence a text is, or quotes as a line of its own.

Texts are brought to one canonical form (case, punctuation, line breaks, copyright
lines and equivalent spellings no longer matter), and entire canonical texts are
compared by digest, so a scan costs one pass over the corpus and a hash join with
the small table of known digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.license_texts import LICENSE_TEXTS

# Spellings that licence texts use for the same words, after punctuation is gone.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "organisation": "organization",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "honour": "honor",
    "per cent": "percent",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "merchantibility": "merchantability",
    "share alike": "sharealike",
}
# A longer line holds more than a copyright statement and is kept.
COPYRIGHT_LINE = r"^(copyright|c) (\S+ ){0,20}(19|20)[0-9][0-9]( \S+){0,20}$|^copyright c( \S+){1,20}$|^all rights reserved$"
# A copyright statement and the words of a licence that may follow it, whatever the line breaks.
COPYRIGHT_BEFORE_TERMS = (
    r"\bcopyright (c|yyyy|(19|20)[0-9][0-9]) (\S+ ){0,40}?"
    r"(?=permission is hereby granted|permission to use copy|redistribution and use in source|this software is provided as is without any express|licensed under the apache license)"
)


def _usual_words(words: Column) -> Column:
    for spelling, usual in EQUIVALENT_SPELLINGS.items():
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return F.regexp_replace(words, COPYRIGHT_BEFORE_TERMS, "")


def running_text(text: Column) -> Column:
    """Lower-case words of an entire text as one line, without copyright statements before a licence's terms."""
    return F.trim(_usual_words(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")))


def canonical_lines(text: Column) -> Column:
    """Lower-case words of each line, without copyright lines and empty lines."""
    words = _usual_words(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " "))
    lines = F.transform(F.split(words, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))


def whole_text(lines: Column) -> Column:
    """Canonical lines as one text, for texts with copyright lines anywhere."""
    return F.array_join(lines, " ")


def known_digests(spark: SparkSession, texts: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """``license_id``, ``digest`` and canonical length of each known text."""
    known = spark.createDataFrame(texts, "license_id string, text string")
    forms = F.array(whole_text(canonical_lines(F.col("text"))), running_text(F.col("text")))
    known, text = known.select("license_id", F.explode(forms).alias("text")), F.col("text")
    return known.select("license_id", F.sha2(text, 256).alias("digest"), F.length(text).alias("length")).dropDuplicates(["digest"])


def scan_licenses(docs: DataFrame, texts: list[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """Licences of each text: ``doc_id, text_digest, license_id, notice_ids, copies``.

    ``license_id`` names the known text that the entire text equals in canonical form,
    read as one running text or without the lines that hold only a copyright statement;
    ``notice_ids`` lists, in order, the licences whose text or notice stands as a line
    of its own. One row for each different pair of id and canonical text, with the
    number of input rows in ``copies``. A NULL text has a NULL digest; it and a text
    without words match nothing. Other columns are ignored.
    """
    known = known_digests(docs.sparkSession, texts)
    lengths = [r.length for r in known.select("length").distinct().collect()]
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"), F.sha2(running_text(F.col("text")), 256).alias("running_digest"))
    # A line of another length than any known text can't equal one.
    fitting = F.filter("lines", lambda line: F.length(line).isin(lengths))
    digests = lines.select(
        "doc_id",
        "running_digest",
        F.sha2(whole_text(F.col("lines")), 256).alias("text_digest"),
        F.array_distinct(F.transform(fitting, lambda line: F.sha2(line, 256))).alias("line_digests"),
    )
    units = digests.select("doc_id", "text_digest", F.posexplode(F.concat(F.array("text_digest", "running_digest"), F.coalesce("line_digests", F.array()))).alias("unit", "digest"))
    # The known table is a constant of this package or an argument, never corpus data.
    found = units.join(F.broadcast(known.select("license_id", "digest")), "digest", "left").where("unit = 0 OR license_id IS NOT NULL")
    return found.groupBy("doc_id", "text_digest").agg(
        F.max(F.when(F.col("unit") < 2, F.col("license_id"))).alias("license_id"),
        F.sort_array(F.collect_set(F.when(F.col("unit") > 1, F.col("license_id")))).alias("notice_ids"),
        F.count_if(F.col("unit") == 0).alias("copies"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences that each document is or quotes."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
