"""Column expressions over post bodies: hashtags, mentions and word shingles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag is '#' and then one or more Unicode letters, decimal digits or
# underscores, taken greedily.
HASHTAG_PATTERN = r"#([\p{L}\p{Nd}_]+)"

# A mention is '@' and then one or more letters, digits or underscores, the
# characters a handle may hold.
MENTION_PATTERN = r"@([A-Za-z0-9_]+)"


def hashtags(body: Column) -> Column:
    """Distinct lower-cased hashtags of a body, without '#'."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(body, F.lit(HASHTAG_PATTERN), 1), F.lower)
    )


def mentions(body: Column) -> Column:
    """Distinct lower-cased handles mentioned in a body, without '@'."""
    return F.array_distinct(
        F.transform(F.regexp_extract_all(body, F.lit(MENTION_PATTERN), 1), F.lower)
    )


def normalized_words(body: Column) -> Column:
    """Lower-cased words of a body, white space collapsed, split on spaces."""
    collapsed = F.trim(F.regexp_replace(F.lower(body), r"\s+", " "))
    return F.split(collapsed, " ")


def links(body: Column) -> Column:
    """The distinct web links in a body, without closing punctuation.

    Links that an ellipsis cuts short are left out.
    """
    found = F.regexp_extract_all(
        body, F.lit("(https?://[A-Za-z0-9\\-._~:/?#\\[\\]@!$&'()*+,;=%]++)(?!…)"), F.lit(1)
    )
    bare = F.transform(found, lambda x: F.regexp_replace(x, "[.,;:!?')]+$", ""))
    return F.array_distinct(F.filter(bare, lambda x: ~x.isin("http://", "https://")))
