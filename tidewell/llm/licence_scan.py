"""Licence scan: canonical digests of whole texts and of their lines, looked up among known ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import bind, read_table
from tidewell.llm.licence_texts import LICENCE_TEXTS

#: Spellings that licence texts use for the same word, after lower-casing.
SPELLINGS = {"licence": "license", "sub-license": "sublicense", "non-commercial": "noncommercial",
             "noninfringement": "non infringement", "organisation": "organization", "favour": "favor",
             "https://": "http://"}
#: Lines that name the owner. A sentence of the licence may also have "copyright" or "(c)" first in a line.
OWNER_LINE = (
    "^\\W*(copyright\\W++(?!(holders?|notices?|and|owner|owners|ownership|laws?|line|disclaimer|permission|license|licence"
    "|interests?|treaty|statements?|patent|resulting|those|or|like|if|are|is|in|to|as|by|also|then|more|including|on|of"
    "|doctrines|the (software|library|program))\\b)|(\\(c\\)|©)\\W*(copyright\\b|\\d)|all rights reserved\\W*$)")


def canonical_lines(text: Column) -> Column:
    """A text's lines without case, punctuation and spelling variants; copyright lines are left out."""
    own = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n"),
                   lambda line: ~line.rlike(OWNER_LINE))
    joined = F.array_join(own, "\n")
    for variant, usual in SPELLINGS.items():
        joined = F.replace(joined, F.lit(variant), F.lit(usual))
    lines = F.split(F.regexp_replace(joined, "[^\\p{L}\\p{N}\\n]+", " "), "\n")
    return F.array_remove(F.transform(lines, lambda line: F.trim(line)), "")


def digest(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, licence, whole_text): the known licences that a document is, or states in a line.

    ``known`` (licence, text) is hashed in the same way and joined by digest. ``whole_text``: the
    entire text is that licence, copyright lines aside. Texts without letters or digits, empty
    and null ones match nothing. A licence named several times in a text gives one row.
    """
    catalogue = known.select("licence", canonical_lines(F.col("text")).alias("c")).where("size(c) > 0").select(
        "licence", digest(F.col("c")).alias("digest")).distinct()
    parts = bind(canonical_lines(F.col("text")), lambda c: F.concat(
        F.array(F.struct(digest(c).alias("digest"), F.lit(True).alias("whole_text"))),
        F.transform(F.array_distinct(c), lambda line: F.struct(
            F.sha2(line, 256).alias("digest"), F.lit(False).alias("whole_text")))))
    return (
        docs.select("doc_id", F.explode(parts).alias("part")).select("doc_id", "part.*")
        .join(catalogue, "digest").groupBy("doc_id", "licence").agg(F.max("whole_text").alias("whole_text"))
    )


def scan_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that the documents are or name."""
    known = spark.createDataFrame(LICENCE_TEXTS, "licence string, text string")
    return scan_licences(read_table(spark, data_dir, "documents"), known)
