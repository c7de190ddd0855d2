"""Independent SQL (DuckDB dialect) stating what the author and body reports return."""

from tideline.plans.ingest_sql import DELIVERIES_CTE

_WITH_AUTHOR = "has_user AND user_id IS NOT NULL AND user_id <> ''"

# Latest version of each valid post: greatest polled_at, then fetch_id, then lowest pos.
_LATEST_CTE = f"""{DELIVERIES_CTE},
lv AS (SELECT * FROM (
  SELECT vd.*, row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, fetch_id DESC, pos ASC) AS rn
  FROM vd) WHERE rn = 1)"""

AUTHOR_LATEST_PROFILE_SQL = f"""WITH {DELIVERIES_CTE},
r AS (SELECT user_id AS author_id, user_name, user_screen_name, user_email, polled_at,
             row_number() OVER (PARTITION BY user_id
               ORDER BY polled_at DESC, user_screen_name DESC NULLS LAST,
                        user_name DESC NULLS LAST, user_email DESC NULLS LAST) AS rn
      FROM vd WHERE {_WITH_AUTHOR})
SELECT author_id, user_name AS name, user_screen_name AS screen_name, user_email AS email,
       polled_at AS last_seen
FROM r WHERE rn = 1"""

AUTHOR_PROFILE_HISTORY_SQL = f"""WITH {DELIVERIES_CTE},
d AS (SELECT DISTINCT user_id AS author_id, polled_at, user_name AS name,
             user_screen_name AS screen_name, user_email AS email
      FROM vd WHERE {_WITH_AUTHOR}),
s AS (SELECT *, lag(struct_pack(n := name, s := screen_name, e := email)) OVER w AS prev,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY author_id
        ORDER BY polled_at, name NULLS FIRST, screen_name NULLS FIRST, email NULLS FIRST)),
starts AS (SELECT author_id, name, screen_name, email, polled_at AS valid_from FROM s
           WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(n := name, s := screen_name, e := email))
SELECT author_id, name, screen_name, email, valid_from,
       lead(valid_from) OVER (PARTITION BY author_id
         ORDER BY valid_from, name NULLS FIRST, screen_name NULLS FIRST, email NULLS FIRST) AS valid_to
FROM starts"""

AUTHOR_RENAMES_SQL = f"""WITH {DELIVERIES_CTE},
f AS (SELECT user_id AS author_id, user_screen_name AS h, min(polled_at) AS first_seen
      FROM vd WHERE {_WITH_AUTHOR} AND user_screen_name IS NOT NULL GROUP BY 1, 2)
SELECT author_id, count(*)::INTEGER AS handle_count, list(h ORDER BY first_seen, h) AS handles
FROM f GROUP BY author_id HAVING count(*) >= 2"""

AUTHOR_DAILY_ACTIVITY_SQL = f"""WITH {_LATEST_CTE}
SELECT user_id AS author_id, CAST(createdAt AS DATE) AS day, count(*) AS posts
FROM lv WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY 1, 2"""

DISTINCT_AUTHORS_DAILY_SQL = f"""WITH {DELIVERIES_CTE}
SELECT CAST(createdAt AS DATE) AS day, count(DISTINCT user_id) AS authors
FROM vd WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY 1"""

AUTHOR_POSTING_SESSIONS_SQL = f"""WITH {_LATEST_CTE},
p AS (SELECT user_id AS author_id, createdAt, id_num FROM lv WHERE user_id IS NOT NULL AND user_id <> ''),
g AS (SELECT *, CASE WHEN lag(createdAt) OVER w IS NULL
                       OR epoch_us(createdAt) - epoch_us(lag(createdAt) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS new_session
      FROM p WINDOW w AS (PARTITION BY author_id ORDER BY createdAt, id_num)),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY author_id ORDER BY createdAt, id_num
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT author_id, min(createdAt) AS session_start, max(createdAt) AS session_end, count(*) AS posts
FROM n GROUP BY author_id, sid"""

TOP_AUTHORS_PER_LIST_SQL = f"""WITH {DELIVERIES_CTE},
l AS (SELECT * FROM (
  SELECT list_id, id, user_id, row_number() OVER (PARTITION BY list_id, id
                                   ORDER BY polled_at DESC, fetch_id DESC, pos ASC) AS rn
  FROM vd) WHERE rn = 1 AND user_id IS NOT NULL AND user_id <> ''),
c AS (SELECT list_id, user_id AS author_id, count(*) AS posts FROM l GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY list_id ORDER BY posts DESC, author_id) AS rank FROM c)
SELECT list_id, rank::INTEGER AS rank, author_id, posts FROM r WHERE rank <= 10"""

MENTION_EDGES_SQL = f"""WITH {_LATEST_CTE},
m AS (SELECT DISTINCT user_id AS author_id, id,
             lower(unnest(regexp_extract_all(body, '@([A-Za-z0-9_]+)', 1))) AS handle
      FROM lv WHERE user_id IS NOT NULL AND user_id <> '')
SELECT author_id, handle, count(*) AS posts FROM m GROUP BY 1, 2"""

HASHTAG_DAILY_COUNTS_SQL = f"""WITH {_LATEST_CTE},
t AS (SELECT DISTINCT id, CAST(createdAt AS DATE) AS day,
             lower(unnest(regexp_extract_all(body, '#([\\p{{L}}\\p{{Nd}}_]+)', 1))) AS hashtag
      FROM lv)
SELECT day, hashtag, count(*) AS posts FROM t GROUP BY 1, 2"""

APPROX_TOP_HASHTAGS_SQL = f"""WITH {_LATEST_CTE},
t AS (SELECT DISTINCT id,
             lower(unnest(regexp_extract_all(body, '#([\\p{{L}}\\p{{Nd}}_]+)', 1))) AS hashtag
      FROM lv),
c AS (SELECT hashtag, count(*)::DOUBLE AS posts_estimate FROM t GROUP BY 1)
SELECT (row_number() OVER (ORDER BY posts_estimate DESC, hashtag))::INTEGER AS rank, hashtag,
       posts_estimate
FROM c ORDER BY rank LIMIT 20"""

POST_TEXT_CHANGES_SQL = f"""WITH {DELIVERIES_CTE},
o AS (SELECT id, body,
             row_number() OVER (PARTITION BY id ORDER BY polled_at, fetch_id, pos DESC) AS r_first,
             row_number() OVER (PARTITION BY id ORDER BY polled_at DESC, fetch_id DESC, pos) AS r_last
      FROM vd),
v AS (SELECT id, count(DISTINCT body) AS versions FROM vd GROUP BY id)
SELECT v.id, v.versions::INTEGER AS versions,
       max(o.body) FILTER (WHERE o.r_first = 1) AS first_body,
       max(o.body) FILTER (WHERE o.r_last = 1) AS last_body
FROM v JOIN o ON o.id = v.id WHERE v.versions >= 2 GROUP BY v.id, v.versions"""

SHARED_LINKS_SQL = f"""WITH {_LATEST_CTE},
raw AS (SELECT id, id_num, user_id,
               unnest(regexp_extract_all(body, 'https?://[A-Za-z0-9._~:/?#\\[\\]@!$&''()*+,;=%-]+…?')) AS found
        FROM lv),
l AS (SELECT DISTINCT id, id_num, user_id, rtrim(found, '.,;:!?'')') AS link
      FROM raw WHERE NOT suffix(found, '…'))
SELECT link, count(*) AS posts, count(DISTINCT nullif(user_id, '')) AS authors,
       arg_min(id, (id_num, id)) AS first_id
FROM l WHERE link NOT IN ('http://', 'https://') GROUP BY link"""

AUTHOR_HANDLE_COLLISIONS_SQL = f"""WITH {DELIVERIES_CTE},
d AS (SELECT DISTINCT user_id AS a, lower(user_screen_name) AS h, polled_at AS t
      FROM vd WHERE {_WITH_AUTHOR} AND user_screen_name <> ''),
s AS (SELECT *, CASE WHEN h = lag(h) OVER w THEN 0 ELSE 1 END AS new
      FROM d WINDOW w AS (PARTITION BY a ORDER BY t, h)),
r AS (SELECT *, sum(new) OVER (PARTITION BY a ORDER BY t, h) AS run FROM s),
spans AS (SELECT a, h, min(t) AS s, max(t) AS e FROM r GROUP BY a, h, run)
SELECT x.h AS handle, list_sort(list_distinct(list(x.a))) AS author_ids,
       min(greatest(x.s, y.s)) AS first_at
FROM spans x JOIN spans y ON x.h = y.h AND x.a <> y.a AND x.s <= y.e AND y.s <= x.e
GROUP BY x.h"""

RETWEET_SOURCES_SQL = f"""WITH {_LATEST_CTE},
rt AS (SELECT id, id_num, lower(regexp_extract(body, '^RT @([A-Za-z0-9_]+): ', 1)) AS handle,
              regexp_replace(body, '^RT @[A-Za-z0-9_]+: ', '') AS rest
       FROM lv WHERE regexp_matches(body, '^RT @[A-Za-z0-9_]+: '))
SELECT rt.id, rt.handle, arg_min(vd.id, vd.id_num) AS source_id
FROM rt LEFT JOIN vd ON lower(vd.user_screen_name) = rt.handle AND vd.body = rt.rest
  AND vd.id_num < rt.id_num
GROUP BY rt.id, rt.handle"""
