"""Line-first cleaning of documents, in DataFrame functions only.

Every line is judged by itself: does it read as a sentence, or as navigation,
shouting, symbol noise or a stock phrase of web pages? Failing lines are
removed. A document that loses too much of its text that way is rejected, as
is one that is too short or mostly repeats itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import SPACE, WORD, let

#: Characters that count as symbols.
SYMBOLS = "[#*$%&|<>]"
#: Words of a text up to which a window's hash and position share one long.
PACKED = (1 << 16) - 1
#: Marks that separate the entries of a menu or a link list.
SEPARATORS = "[|»›•·]"
#: Phrases that web pages put around their text.
STOCK_PHRASES = [
    "accept cookies",
    "all rights reserved",
    "click here",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "read more",
    "sign up",
    "subscribe to",
    "terms of use",
]
#: The end of a sentence: its mark, closing quotes or brackets, then a space or the line's end.
SENTENCE_END = "[.!?:;…。！？][\"'”’»)\\]]*(\\s|$)"


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def repeated_words(words: Column, packed_words: int = PACKED) -> Column:
    """How many words lie in a 3-word window that occurs twice or more.

    Window hashes are sorted together with their positions, so equal windows end
    up side by side. For texts of up to ``packed_words`` words both fit one long, which
    sorts faster: the position takes the low bits and the hash keeps at least 48.
    Longer texts keep all 64 bits of the hash.
    """

    def neighbours(rows: Column, window: Callable[[Column], Column]) -> Column:
        return F.filter(
            rows,
            lambda x, i: F.coalesce(window(x) == window(F.get(rows, i - 1)), F.lit(False))
            | F.coalesce(window(x) == window(F.get(rows, i + 1)), F.lit(False)),
        )

    def positions(packed: Column, bits: Column) -> Column:
        found = neighbours(packed, lambda x: F.call_function("shiftright", x, bits))
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low)))

    def windows(w: Column, row: Callable[[Column, Column], Column]) -> Column:
        """The rows made of each window's hash and position, sorted."""
        firsts = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        return F.sort_array(
            F.transform(
                firsts, lambda x, i: row(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), i.cast("long"))
            )
        )

    def positions_of_many(w: Column) -> Column:
        rows = windows(w, lambda hashed, i: F.struct(hashed.alias("hash"), i.alias("at")))
        found = let(rows, lambda s: neighbours(s, lambda x: x["hash"]))
        return F.sort_array(F.transform(found, lambda x: x["at"]))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        )

    def positions_of_few(w: Column) -> Column:
        def packed(bits: Column) -> Column:
            return windows(w, lambda hashed, i: F.call_function("shiftleft", hashed, bits).bitwiseOR(i))

        bits = F.length(F.bin(F.size(w).cast("long")))
        return let(bits, lambda b: let(packed(b), lambda s: positions(s, b)))

    return let(
        words,
        lambda w: let(
            F.when(F.size(w) <= packed_words, positions_of_few(w)).otherwise(positions_of_many(w)), covered
        ),
    )


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    words = F.greatest(_count(F.concat(F.lit(" "), line), f"{SPACE}(?={WORD})"), F.lit(1))
    phrases = "|".join(STOCK_PHRASES)
    stock = F.array_join(F.regexp_extract_all(F.lower(line), F.lit(f"({phrases})"), F.lit(0)), " ")
    return (
        line.rlike(SENTENCE_END)
        & (_count(line, SEPARATORS) * 5 < words)
        & (_count(line, "!") * 3 < words + 3)
        & (_count(line, SYMBOLS) * 5 < words + 5)
        # Prose may hold a stock phrase; a line fails if they are a fifth of its words.
        & (~F.lower(line).rlike(phrases) | ((_count(stock, " ") + 1) * 5 < words))
    )


def clean_lines(
    docs: DataFrame, min_words: int = 50, max_lost: float = 0.3, carry: Sequence[str] = ()
) -> DataFrame:
    """Every row of ``docs`` with its counts, its verdict and its cleaned text.

    Returns doc_id, carried (a struct of the columns in ``carry``), n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, clean_text. ``base_failed`` marks texts of fewer than
    ``min_words`` words and texts with over half their words in repeated 3-word
    windows; ``kept`` also needs that the removed lines hold at most
    ``max_lost`` of the characters. A null text has no words and is rejected.
    Repeated rows are judged one by one; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select(
        "doc_id",
        F.struct("doc_id", *carry).alias("carried"),
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).cast("long").alias("n_symbols"),
        let(
            F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)),
            lambda lines: F.struct(
                (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("repeated"),
                F.length(F.array_join(lines, "\n")).alias("before"),
                F.array_join(F.filter(lines, good_line), "\n").alias("text"),
            ),
        ).alias("lines"),
    ).select(
        "doc_id",
        "carried",
        "word_chars",
        "n_symbols",
        "lines",
        let(
            F.col("words"),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")
            ),
        ).alias("words"),
    )
    failed = (F.col("words.n") < min_words) | (
        F.col("words.repeated") * 100 > F.col("words.n") * 50
    )
    enough = F.length("lines.text") >= F.col("lines.before") * (1 - max_lost)
    row = F.struct(
        "doc_id",
        "carried",
        F.col("words.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("lines.repeated").alias("n_dup_lines"),
        F.col("words.repeated").alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & enough).alias("kept"),
        F.col("lines.text").alias("clean_text"),
    )
    # As rows of a generator the results are final: a filter on them doesn't compute them again.
    return counted.select(F.inline(F.array(row)))
