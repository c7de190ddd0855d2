"""Jobs that apply the corpus operators to whole tables.

Each takes the session and the folder that holds ``<table>.parquet`` and
returns a DataFrame. Tokenizer files come from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import alignment, collocations, exact, jaccard, languages, packing, passages, pieces, quality, shards, site_tree, suffixes
from tideline.llm.common import table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return site_tree.main_text(table(spark, root, "pages"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether it is fit to keep."""
    return quality.clean_lines(table(spark, root, "documents")).drop("carried", "clean_text")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def training_shards(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen shards of all documents, each with the corpus's mixture of sources."""
    placed = shards.proportional_shards(table(spark, root, "documents"), 16, F.col("source"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have equal texts, and which one of them to keep."""
    return exact.exact_duplicates(table(spark, root, "documents"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece ids, segmented with merge dropout."""
    return pieces.encode_documents(
        table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to, and its number of links."""
    return jaccard.similar_documents(table(spark, root, "documents"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is left without passages of 400 bytes that occur elsewhere."""
    return suffixes.without_repeats(table(spark, root, "documents")).drop("carried", "text")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Where each document nearly repeats 50 words or more of another, and which ones that connects."""
    return passages.passage_classes(table(spark, root, "documents"))


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a SentencePiece model line up in every document."""
    return alignment.align_tokenizers(
        table(spark, root, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.LanguageModel.learn(docs.where(~held_out))
    return languages.label_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The most telling phrases of two and three words in each language."""
    return collocations.mine_collocations(table(spark, root, "documents"))
