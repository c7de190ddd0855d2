"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame that is written as
Parquet and read again as the next stage's documents. All stages but the last
return the columns that they got.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.common import materialize, table
from tideline.llm.exact import exact_duplicates, normal_sha256
from tideline.llm.jaccard import similar_documents
from tideline.llm.packing import pack
from tideline.llm.quality import clean_lines
from tideline.llm.queries import tokenizer_file
from tideline.llm.suffixes import without_repeats


#: Length from which a repeated passage is cut: well below 50 words, whatever their length.
REPEAT_BYTES = 200


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text")]


def _with_text(judged: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The carried columns with a new text, and its length where ``n_chars`` holds that."""
    new = {"doc_id": F.col("doc_id"), "text": F.col(text), "n_chars": F.length(text).cast("long")}
    return judged.select(*[new[c] if c in new else F.col("carried")[c] for c in columns]).toDF(*columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop navigation, boilerplate and noise lines, and documents that are mostly such."""
    judged = clean_lines(docs, carry=_others(docs)).where("kept")
    return _with_text(judged, "clean_text", docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of equal texts, keep the one with the smallest ``doc_id``; of rows that repeat it, one."""

    def copy(sha256: Column) -> Column:
        return F.struct("doc_id", sha256.alias("sha256")).alias("copy")

    kept = exact_duplicates(docs).where("kept").select(copy(F.col("text_sha256")))
    rows = docs.select(copy(normal_sha256(F.col("text"))), F.struct("*").alias("row"))
    # Both steps share one key, so the texts are shuffled once.
    return rows.join(kept.hint("shuffle_hash"), "copy").dropDuplicates(["copy"]).select("row.*")


def keep_one_version(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents that near-duplicates connect, keep the one with the smallest ``doc_id``.

    Ids may be missing or repeat, so a document is known by its id and text.
    """
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    found = similar_documents(docs.select(name.alias("doc_id"), "text"))
    kept = found.where("doc_id = class_id").select(F.col("doc_id").alias("name"))
    rows = docs.select(name.alias("name"), F.struct("*").alias("row"))
    return rows.join(kept, "name", "left_semi").dropDuplicates(["name"]).select("row.*")


def drop_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that occur elsewhere, and drop documents with nothing left."""
    cut = without_repeats(docs, REPEAT_BYTES, carry=_others(docs))
    # As rows of a generator the texts are final: the filter doesn't cut them again in a second Python worker.
    final = cut.select(F.inline(F.array(F.struct("*"))))
    return _with_text(final.where("n_removed = 0 or text rlike '\\\\S'"), "text", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all documents in sequences of 2,048 tokens.

    Python workers live on after a stage, so they remember fewer words here than
    where packing is the only job.
    """
    return pack(docs, tokenizer_file("word_bpe_49k.json"), words=100_000)


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", keep_one_copy),
    ("near-duplicate join", keep_one_version),
    ("repeated passages", drop_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; returns the packed pieces."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
