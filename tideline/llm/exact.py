"""Exact duplicate removal by polynomial fingerprints that combine.

A text is read as a number in base 256 modulo a prime. The fingerprint of two
joined pieces follows from those of the pieces: the left one is shifted by the
right one's length and the right one added. So a text is hashed piece by piece,
however long it is, and the pieces are combined afterwards.

Equal fingerprints are not trusted. Texts that share one are cut into chunks
and compared chunk by chunk, as a streaming aggregate per chunk number that
combines on the map side; thousands of copies therefore meet as one row per
task. If chunks differ, the texts of that fingerprint are told apart by their
SHA-256.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import SPACE, let, materialize

#: A 119-bit prime; no power of 256 below the length of any text is 1 modulo it.
PRIME = 560974355774337031684111076436167989
#: Code points in a piece that is hashed or compared at once.
PIECE = 1 << 20


def normal_text(text: Column) -> Column:
    """The text with each run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def normal_sha256(text: Column) -> Column:
    return F.sha2(normal_text(text), 256)


def fingerprint(data: bytes, prime: int = PRIME) -> int:
    return int.from_bytes(data, "big") % prime


def combine(left: int, right: int, right_bytes: int, prime: int = PRIME) -> int:
    """The fingerprint of two joined pieces."""
    return (left * pow(256, right_bytes, prime) + right) % prime


def _pieces(text: Column, size: int) -> Column:
    def cut(whole: Column) -> Column:
        last = F.greatest(F.lit(0), F.floor((F.length(whole) - 1) / size)).cast("int")
        return F.transform(
            F.sequence(F.lit(0), last), lambda i: F.substring(whole, i * size + 1, F.lit(size))
        )

    return let(text, cut)


def _piece_hash(prime: int):
    @F.pandas_udf("n long, hash string")
    def hashed(pieces: pd.Series) -> pd.DataFrame:
        data = [x.encode() for x in pieces]
        return pd.DataFrame(
            {"n": [len(x) for x in data], "hash": [f"{fingerprint(x, prime):x}" for x in data]}
        )

    return hashed


def _combined(prime: int):
    @F.pandas_udf("string")
    def combined(parts: pd.Series) -> pd.Series:
        out = []
        for row in parts:
            value = 0
            for part in row:
                value = combine(value, int(part["hash"], 16), part["n"], prime)
            out.append(f"{value:x}")
        return pd.Series(out)

    return combined


def fingerprints(texts: DataFrame, piece: int = PIECE, prime: int = PRIME) -> DataFrame:
    """(doc_id, text_sha256, row, n_bytes, print) for every row with ``doc_id`` and ``text``."""
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    hashed = numbered.select(
        "doc_id",
        "row",
        F.sha2("text", 256).alias("text_sha256"),
        F.posexplode(_pieces(F.col("text"), piece)).alias("no", "piece"),
    ).withColumn("piece", _piece_hash(prime)("piece"))
    return (
        hashed.groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("text_sha256").alias("text_sha256"),
            F.sum("piece.n").alias("n_bytes"),
            F.sort_array(F.collect_list(F.struct("no", "piece.n", "piece.hash"))).alias("parts"),
        )
        .select("doc_id", "text_sha256", "row", "n_bytes", _combined(prime)("parts").alias("print"))
    )


def _colliding(texts: DataFrame, prints: DataFrame, piece: int) -> DataFrame:
    """The (print, n_bytes) that texts share although some chunk of them differs."""
    key = ["print", "n_bytes"]
    shared = prints.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    suspects = (
        prints.join(shared, key)
        .select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha"), *key)
        .distinct()
        .hint("shuffle_hash")
    )
    same_row = F.col("doc_id").eqNullSafe(F.col("id")) & (F.sha2("text", 256) == F.col("sha"))
    return (
        texts.join(suspects, same_row)
        .select(F.struct(*key).alias("key"), F.posexplode(_pieces(F.col("text"), piece)))
        .groupBy("key", "pos")
        .agg(F.min("col").alias("least"), F.max("col").alias("most"))
        .where("least != most")
        .select("key.*")
        .distinct()
    )


def exact_duplicates(docs: DataFrame, piece: int = PIECE, prime: int = PRIME) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are the same after each run of white space is made
    one space. Of equal texts the row with the smallest ``doc_id`` is kept; of
    rows that repeat that ``doc_id`` too, one. Rows without a ``doc_id`` are
    kept only if no other row has their text. A null text counts as empty, and
    empty texts equal one another. Other columns of ``docs`` are not read.
    """
    texts = docs.select("doc_id", normal_text(F.col("text")).alias("text"))
    prints = materialize(fingerprints(texts, piece, prime), "fingerprints")
    colliding = materialize(_colliding(texts, prints, piece), "colliding")
    key = ["print", "n_bytes", "variant"]
    keyed = prints.join(colliding.withColumn("hit", F.lit(True)), key[:2], "left").select(
        "doc_id",
        "row",
        "text_sha256",
        *key[:2],
        F.when(F.col("hit"), F.col("text_sha256")).otherwise("").alias("variant"),
    )
    groups = keyed.groupBy(*key).agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("keep"),
        F.count(F.lit(1)).alias("group_size"),
    )
    return keyed.join(groups, key).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )
