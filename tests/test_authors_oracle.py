"""Author and body reports agree with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from support import assert_same_rows, sf_dir
from tideline.plans import authors, content
from tideline.plans import authors_sql as sql

CASES = [
    (authors.author_latest_profile, sql.AUTHOR_LATEST_PROFILE_SQL),
    (authors.author_profile_history, sql.AUTHOR_PROFILE_HISTORY_SQL),
    (authors.author_renames, sql.AUTHOR_RENAMES_SQL),
    (authors.author_daily_activity, sql.AUTHOR_DAILY_ACTIVITY_SQL),
    (authors.author_posting_sessions, sql.AUTHOR_POSTING_SESSIONS_SQL),
    (authors.top_authors_per_list, sql.TOP_AUTHORS_PER_LIST_SQL),
    (authors.mention_edges, sql.MENTION_EDGES_SQL),
    (content.hashtag_daily_counts, sql.HASHTAG_DAILY_COUNTS_SQL),
    (content.approx_top_hashtags, sql.APPROX_TOP_HASHTAGS_SQL),
    (content.post_text_changes, sql.POST_TEXT_CHANGES_SQL),
    (content.shared_links, sql.SHARED_LINKS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_author_reports_match_sql(spark, job, query, scale):
    root = sf_dir(scale)
    assert_same_rows(job(spark, root), query, root)
