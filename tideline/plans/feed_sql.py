"""Independent SQL (DuckDB dialect) stating what the poll and delivery reports return."""

from tideline.plans.ingest_sql import DELIVERIES_CTE, PAGE_ELEMENTS_CTE, VALID_POST_SQL

# A page (row of pages1) is usable.
USABLE_PAGE_SQL = (
    "(error IS NULL AND list_id IS NOT NULL AND polled_at IS NOT NULL AND data IS NOT NULL)"
)

# Seconds between two instants, with microseconds.
def _secs(later: str, earlier: str) -> str:
    return f"((epoch_us({later}) - epoch_us({earlier})) / 1e6)"


DAILY_INGEST_SUMMARY_SQL = f"""WITH {PAGE_ELEMENTS_CTE},
alld AS (SELECT polled_at, p.id_str AS id, {VALID_POST_SQL} AS valid FROM el),
polls AS (SELECT CAST(polled_at AS DATE) AS day, count(*) AS polls,
                 count(*) FILTER (WHERE error IS NOT NULL) AS failed
          FROM pages1 WHERE polled_at IS NOT NULL GROUP BY 1),
posts AS (SELECT CAST(polled_at AS DATE) AS day, count(*) FILTER (WHERE valid) AS deliveries,
                 count(*) FILTER (WHERE NOT valid) AS rejected_posts
          FROM alld GROUP BY 1),
firsts AS (SELECT id, CAST(min(polled_at) AS DATE) AS day FROM alld WHERE valid GROUP BY id),
newp AS (SELECT day, count(*) AS new_posts FROM firsts GROUP BY day)
SELECT p.day, p.polls, p.failed, coalesce(d.deliveries, 0) AS deliveries,
       coalesce(n.new_posts, 0) AS new_posts, coalesce(d.rejected_posts, 0) AS rejected_posts
FROM polls p LEFT JOIN posts d USING (day) LEFT JOIN newp n USING (day)"""

LIST_POLL_HEALTH_SQL = f"""WITH {PAGE_ELEMENTS_CTE},
alld AS (SELECT list_id, polled_at, {VALID_POST_SQL} AS valid FROM el),
polls AS (
  SELECT list_id, CAST(polled_at AS DATE) AS day, count(*) AS polls,
         count(*) FILTER (WHERE error IS NOT NULL) AS failed,
         count(*) FILTER (WHERE error IS NULL AND data IS NULL) AS malformed,
         count(*) FILTER (WHERE error IS NULL AND data IS NOT NULL AND len(data) = 0) AS empty
  FROM pages1 WHERE list_id IS NOT NULL AND polled_at IS NOT NULL GROUP BY 1, 2),
posts AS (SELECT list_id, CAST(polled_at AS DATE) AS day, count(*) AS deliveries,
                 count(*) FILTER (WHERE NOT valid) AS invalid_posts
          FROM alld GROUP BY 1, 2)
SELECT p.list_id, p.day, polls, failed, malformed, empty, coalesce(deliveries, 0) AS deliveries,
       coalesce(invalid_posts, 0) AS invalid_posts
FROM polls p LEFT JOIN posts d USING (list_id, day)"""

DELIVERY_OVERLAP_RATE_SQL = f"""WITH {DELIVERIES_CTE}
SELECT list_id, count(*) AS deliveries, count(DISTINCT id) AS distinct_posts,
       1 - count(DISTINCT id)::DOUBLE / count(*) AS repeat_share
FROM vd GROUP BY list_id"""

LIST_CURSOR_STATE_SQL = f"""WITH {DELIVERIES_CTE},
pg AS (SELECT list_id, max(polled_at) FILTER (WHERE {USABLE_PAGE_SQL}) AS last_polled_at,
              count(*) FILTER (WHERE {USABLE_PAGE_SQL}) AS ok_polls,
              count(*) FILTER (WHERE error IS NOT NULL) AS failed_polls
       FROM pages1 WHERE list_id IS NOT NULL GROUP BY list_id),
nw AS (SELECT list_id, arg_max(id, id_num) AS newest_id FROM vd GROUP BY list_id)
SELECT pg.list_id, last_polled_at, newest_id, ok_polls, failed_polls
FROM pg LEFT JOIN nw USING (list_id)"""

PAGE_SIZE_SHORTFALL_SQL = f"""WITH {PAGE_ELEMENTS_CTE}
SELECT p.list_id, f.page_size, count(*) AS polls,
       count(*) FILTER (WHERE len(p.data) < f.page_size) AS short_polls,
       (count(*) FILTER (WHERE len(p.data) < f.page_size))::DOUBLE / count(*) AS short_share
FROM pages1 p JOIN followed_lists f ON f.list_id = p.list_id
WHERE p.error IS NULL AND p.polled_at IS NOT NULL AND p.data IS NOT NULL
GROUP BY p.list_id, f.page_size"""

LIST_REGISTRY_COVERAGE_SQL = f"""WITH {PAGE_ELEMENTS_CTE},
pg AS (SELECT list_id, count(*) FILTER (WHERE {USABLE_PAGE_SQL}) AS ok_polls,
              count(*) FILTER (WHERE error IS NOT NULL) AS failed_polls,
              max(polled_at) FILTER (WHERE {USABLE_PAGE_SQL}) AS last_polled_at
       FROM pages1 WHERE list_id IS NOT NULL GROUP BY list_id)
SELECT coalesce(f.list_id, pg.list_id) AS list_id, f.list_id IS NOT NULL AS registered,
       f.active, coalesce(ok_polls, 0) AS ok_polls, coalesce(failed_polls, 0) AS failed_polls,
       last_polled_at
FROM followed_lists f FULL OUTER JOIN pg ON f.list_id = pg.list_id"""

POLL_INTERVAL_DRIFT_SQL = f"""WITH {PAGE_ELEMENTS_CTE},
pp AS (SELECT p.list_id, f.poll_interval_s, p.polled_at
       FROM pages1 p JOIN followed_lists f ON f.list_id = p.list_id
       WHERE p.polled_at IS NOT NULL),
polls AS (SELECT list_id, poll_interval_s, count(*) AS polls FROM pp GROUP BY 1, 2),
times AS (SELECT DISTINCT list_id, poll_interval_s, polled_at FROM pp),
gaps AS (SELECT list_id, poll_interval_s,
                {_secs('polled_at', 'lag(polled_at) OVER (PARTITION BY list_id ORDER BY polled_at)')} AS gap
         FROM times),
g AS (SELECT list_id, max(gap) AS max_gap_s,
             count(*) FILTER (WHERE gap > 2 * poll_interval_s) AS late_gaps
      FROM gaps WHERE gap IS NOT NULL GROUP BY list_id),
m AS (SELECT list_id, {_secs('max(polled_at)', 'min(polled_at)')} / (count(*) - 1) AS mean_gap_s
      FROM times GROUP BY list_id HAVING count(*) >= 2)
SELECT p.list_id, p.poll_interval_s, p.polls, m.mean_gap_s, g.max_gap_s,
       coalesce(g.late_gaps, 0) AS late_gaps
FROM polls p LEFT JOIN g USING (list_id) LEFT JOIN m USING (list_id)
WHERE p.polls >= 2"""

POLL_GAP_DETECTION_SQL = f"""WITH {DELIVERIES_CTE},
pp AS (SELECT fetch_id, list_id, polled_at, min(id_num) AS lo_num, arg_min(id, id_num) AS lo,
              max(id_num) AS hi_num, arg_max(id, id_num) AS hi
       FROM vd GROUP BY 1, 2, 3),
sized AS (SELECT pp.*, len(p1.data) AS n_posts, coalesce(f.page_size, 20) AS n
          FROM pp JOIN pages1 p1 ON p1.fetch_id = pp.fetch_id
          LEFT JOIN followed_lists f ON f.list_id = pp.list_id),
seq AS (SELECT *, lag(polled_at) OVER w AS prev_polled_at, lag(hi_num) OVER w AS prev_hi_num,
               lag(hi) OVER w AS prev_hi
        FROM sized WINDOW w AS (PARTITION BY list_id ORDER BY polled_at, fetch_id))
SELECT list_id, prev_polled_at, polled_at, prev_hi AS prev_newest_id, lo AS oldest_id
FROM seq WHERE prev_hi_num IS NOT NULL AND n_posts >= n AND lo_num > prev_hi_num"""

PAGE_ORDER_CHECK_SQL = f"""WITH {PAGE_ELEMENTS_CTE},
ids AS (SELECT fetch_id, pos, TRY_CAST(p.id_str AS BIGINT) AS id_num FROM el WHERE {VALID_POST_SQL}),
seq AS (SELECT fetch_id, id_num, lag(id_num) OVER (PARTITION BY fetch_id ORDER BY pos) AS prev
        FROM ids),
bad AS (SELECT DISTINCT fetch_id FROM seq WHERE prev IS NOT NULL AND id_num >= prev)
SELECT p.fetch_id, p.list_id, p.polled_at, len(p.data)::INTEGER AS posts
FROM pages1 p JOIN bad ON bad.fetch_id = p.fetch_id"""

HOURLY_POST_VOLUME_SQL = f"""WITH {DELIVERIES_CTE}
SELECT list_id, date_trunc('hour', createdAt) AS window_start,
       date_trunc('hour', createdAt) + INTERVAL 1 HOUR AS window_end, count(DISTINCT id) AS posts
FROM vd GROUP BY 1, 2, 3"""

SLIDING_POST_VOLUME_SQL = f"""WITH {DELIVERIES_CTE},
q AS (SELECT DISTINCT list_id, id,
             to_timestamp(floor(epoch_us(createdAt) / 900000000) * 900) AS q0 FROM vd),
w AS (SELECT list_id, id, q0 - k * INTERVAL 15 MINUTE AS window_start FROM q, range(4) r(k))
SELECT list_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT id) AS posts
FROM w GROUP BY 1, 2, 3"""

# Per list and valid id, seconds from creation to first delivery in the list.
_DELAYS_CTE = f"""{DELIVERIES_CTE},
f AS (SELECT list_id, id, min(struct_pack(a := polled_at, b := createdAt)) AS s
      FROM vd GROUP BY 1, 2),
dl AS (SELECT list_id, id, {_secs('s.a', 's.b')} AS delay FROM f)"""

INGEST_LATENCY_STATS_SQL = f"""WITH {_DELAYS_CTE},
r AS (SELECT list_id, delay, row_number() OVER (PARTITION BY list_id ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY list_id) AS n FROM dl)
SELECT list_id, max(n) AS posts, min(delay) AS min_s,
       max(delay) FILTER (WHERE rn = greatest(ceil(0.5 * n), 1)) AS median_s,
       max(delay) FILTER (WHERE rn = greatest(ceil(0.95 * n), 1)) AS p95_s,
       max(delay) AS max_s
FROM r GROUP BY list_id"""

FIRST_DELIVERY_DELAYS_SQL = f"""WITH {_DELAYS_CTE}
SELECT list_id, list(delay ORDER BY delay) AS delays FROM dl GROUP BY list_id"""

POST_FIRST_LAST_SEEN_SQL = f"""WITH {DELIVERIES_CTE}
SELECT id, min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
       count(*) AS deliveries, list_sort(list_distinct(list(list_id))) AS lists
FROM vd GROUP BY id"""

CROSS_LIST_POSTS_SQL = f"""WITH {DELIVERIES_CTE},
s AS (SELECT id, list_sort(list_distinct(list(list_id))) AS lists FROM vd GROUP BY id)
SELECT id, len(lists)::BIGINT AS list_count, lists FROM s WHERE len(lists) >= 2"""

LIST_OVERLAP_PAIRS_SQL = f"""WITH {DELIVERIES_CTE},
pl AS (SELECT DISTINCT id, list_id FROM vd)
SELECT a.list_id AS list_a, b.list_id AS list_b, count(*) AS shared_posts
FROM pl a JOIN pl b ON a.id = b.id AND a.list_id < b.list_id
GROUP BY 1, 2"""

RETWEET_SHARE_PER_LIST_SQL = f"""WITH {DELIVERIES_CTE},
pp AS (SELECT list_id, id, bool_or(retweeted) AS rt FROM vd GROUP BY 1, 2)
SELECT list_id, count(*) AS posts, count(*) FILTER (WHERE rt) AS retweeted_posts,
       (count(*) FILTER (WHERE rt))::DOUBLE / count(*) AS share
FROM pp GROUP BY list_id"""

EMAIL_EXPOSURE_AUDIT_SQL = f"""WITH {DELIVERIES_CTE}
SELECT list_id, count(DISTINCT id) AS posts,
       count(DISTINCT id) FILTER (WHERE user_email IS NOT NULL AND user_email <> '') AS posts_with_email,
       count(DISTINCT user_id) FILTER (WHERE user_email IS NOT NULL AND user_email <> '') AS authors_with_email
FROM vd GROUP BY list_id"""

LANG_SHARE_DAILY_SQL = f"""WITH {DELIVERIES_CTE},
lv AS (SELECT list_id, id, lang, createdAt,
              row_number() OVER (PARTITION BY list_id, id
                                 ORDER BY polled_at DESC, fetch_id DESC, pos ASC) AS rn
       FROM vd),
per AS (SELECT list_id, CAST(createdAt AS DATE) AS day, lang, count(*) AS posts
        FROM lv WHERE rn = 1 GROUP BY 1, 2, 3)
SELECT list_id, day, lang, posts, posts / sum(posts) OVER (PARTITION BY list_id, day) AS share
FROM per"""

LIST_FRESHNESS_REPORT_SQL = f"""WITH {DELIVERIES_CTE},
polls AS (SELECT fetch_id, list_id, polled_at,
                 error IS NULL AND data IS NOT NULL AS ok
          FROM pages1 WHERE list_id IS NOT NULL AND polled_at IS NOT NULL),
r AS (SELECT polls.*, (SELECT max(createdAt) FROM vd
        WHERE vd.list_id = polls.list_id AND vd.polled_at <= polls.polled_at) AS newest_created_at
      FROM polls)
SELECT *, (epoch_us(polled_at) - epoch_us(newest_created_at)) / 1e6 AS age_s FROM r"""
