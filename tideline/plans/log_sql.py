"""Independent SQL (DuckDB dialect) stating what the log jobs and post-table reports return."""

from tideline.plans.ingest_sql import (
    AUTHOR_SQL,
    CREATED_AT_SQL,
    DELIVERIES_CTE,
    LINE_ELEMENTS_CTE,
    URL_SQL,
    VALID_POST_SQL,
)

# Log records whose value is a JSON object with a non-null id, decoded by field name.
DECODED_CTE = """
dec AS (
  SELECT topic, "partition", "offset", key, value, "timestamp",
         value->>'id' AS id, value->>'text' AS text, value->>'url' AS url, value->>'lang' AS lang,
         TRY_CAST(value->>'createdAt' AS TIMESTAMPTZ) AS createdAt,
         CASE WHEN json_type(value, '$.author') = 'OBJECT' THEN struct_pack(
           id := value->'author'->>'id', name := value->'author'->>'name',
           screen_name := value->'author'->>'screen_name', email := value->'author'->>'email')
         END AS author,
         TRY_CAST(value->>'retweeted' AS BOOLEAN) AS retweeted
  FROM log_records
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND value->>'id' IS NOT NULL
)"""

_LATEST = """
SELECT id, text, url, lang, createdAt, author, retweeted, "timestamp" AS delivered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, value DESC) AS rn
  FROM dec {where}) WHERE rn = 1"""

LOG_DECODE_SQL = f"""WITH {DECODED_CTE}
SELECT "partition", "offset", id, text, url, lang, createdAt, author, retweeted,
       "timestamp" AS delivered_at
FROM dec"""

POST_DEDUPE_SQL = f"WITH {DECODED_CTE} {_LATEST.format(where='')}"

POST_SNAPSHOT_AS_OF_SQL = (
    f"WITH {DECODED_CTE} "
    + _LATEST.format(where="WHERE \"timestamp\" <= TIMESTAMPTZ '2026-03-03 12:00:00+00'")
)

POST_KEY_CONFLICTS_SQL = f"""WITH {DECODED_CTE}
SELECT id, list_sort(list_distinct(list(key))) AS keys, count(*) AS records
FROM dec WHERE key IS NOT NULL GROUP BY id HAVING count(DISTINCT key) >= 2"""

LOG_OFFSET_AUDIT_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM log_records GROUP BY 1, 2"""

LOG_REPLAY_DUPLICATES_SQL = """
SELECT topic, "partition", key, value, "timestamp", count(*) AS copies,
       list_sort(list("offset")) AS offsets
FROM log_records GROUP BY topic, "partition", key, value, "timestamp" HAVING count(*) >= 2"""

LOG_COMPACT_BY_KEY_SQL = """
SELECT topic, "partition", key, "offset", value, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM log_records WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL"""

LATE_DELIVERY_AUDIT_SQL = """
SELECT "partition", "offset", "timestamp", max_before,
       (epoch_us(max_before) - epoch_us("timestamp")) / 1e6 AS lag_s
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM log_records)
WHERE (epoch_us(max_before) - epoch_us("timestamp")) / 1e6 > 600"""

LOG_TO_POST_TABLE_SQL = f"""WITH {DECODED_CTE}, t AS ({_LATEST.format(where='')})
SELECT id, text, url, lang, createdAt, author, retweeted, CAST(createdAt AS DATE) AS created_date,
       delivered_at FROM t"""

POST_TABLE_SINK_SQL = f"""WITH {DECODED_CTE}, t AS ({_LATEST.format(where='')})
SELECT id, text, url, lang, createdAt, author, retweeted, delivered_at,
       CAST(createdAt AS DATE) AS created_date FROM t"""

POST_CHANGE_CAPTURE_SQL = f"""WITH {DECODED_CTE}, l AS ({_LATEST.format(where='')})
SELECT coalesce(s.id, l.id) AS id,
       CASE WHEN s.id IS NULL THEN 'insert' WHEN l.id IS NULL THEN 'keep'
            WHEN s.text IS NOT DISTINCT FROM l.text AND s.url IS NOT DISTINCT FROM l.url
             AND s.lang IS NOT DISTINCT FROM l.lang AND s.createdAt IS NOT DISTINCT FROM l.createdAt
             AND s.author IS NOT DISTINCT FROM l.author
             AND s.retweeted IS NOT DISTINCT FROM l.retweeted THEN 'unchanged'
            ELSE 'update' END AS change
FROM stored_posts s FULL OUTER JOIN l ON s.id = l.id"""

POST_TABLE_DAILY_COUNTS_SQL = """
SELECT created_date, count(*) AS posts FROM stored_posts GROUP BY created_date"""

POST_JSONL_EXPORT_SQL = """
SELECT id, created_date, to_json(struct_pack(
  id := id, text := text, url := url, lang := lang,
  createdAt := strftime(createdAt, '%Y-%m-%dT%H:%M:%SZ'),
  author := struct_pack(id := author.id, name := author.name, screen_name := author.screen_name,
                        email := author.email),
  retweeted := retweeted))::VARCHAR AS line
FROM stored_posts"""

POST_TABLE_UPSERT_SQL = f"""WITH {DECODED_CTE},
l AS (SELECT id, text, url, lang, createdAt, author, retweeted,
             CAST(createdAt AS DATE) AS created_date, "timestamp" AS delivered_at FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, value DESC) AS rn
        FROM dec) WHERE rn = 1),
s AS (SELECT id, text, url, lang, createdAt, author, retweeted, created_date, delivered_at
      FROM stored_posts),
w AS (SELECT l.* FROM l LEFT JOIN s ON s.id = l.id
      WHERE s.id IS NULL OR l.delivered_at > s.delivered_at)
SELECT * FROM w
UNION ALL
SELECT * FROM s WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = s.id)"""

LOG_EMAIL_ERASURE_SQL = f"""WITH {DECODED_CTE}
SELECT topic, "partition", "offset", r.key,
       to_json(struct_pack(id := dec.id, text := dec.text, url := dec.url, lang := dec.lang,
         createdAt := strftime(dec.createdAt, '%Y-%m-%dT%H:%M:%SZ'),
         author := CASE WHEN dec.author IS NOT NULL THEN struct_pack(id := dec.author.id,
           name := dec.author.name, screen_name := dec.author.screen_name, email := NULL::VARCHAR) END,
         retweeted := dec.retweeted))::VARCHAR AS value, headers, r."timestamp"
FROM dec JOIN log_records r USING (topic, "partition", "offset")
UNION ALL
SELECT topic, "partition", "offset", key, NULL, headers, "timestamp" FROM log_records WHERE value IS NULL"""

# All versions of a post in the landed pages, raw lines, log and stored table.
_POST = f"""{URL_SQL} AS url, p.lang AS lang, {CREATED_AT_SQL} AS createdAt, {AUTHOR_SQL} AS author,
  coalesce(p.retweeted, false) AS retweeted, polled_at AS delivered_at"""

POST_TABLE_REBUILD_SQL = f"""WITH {LINE_ELEMENTS_CTE}, {DELIVERIES_CTE}, {DECODED_CTE},
c AS (
  SELECT p.id_str AS id, coalesce(p.full_text, p.text) AS text, {_POST} FROM vd
  UNION ALL
  SELECT p.id_str AS id, coalesce(p.full_text, p.text) AS text, {_POST} FROM lp WHERE {VALID_POST_SQL}
  UNION ALL
  SELECT id, text, url, lang, createdAt, author, retweeted, "timestamp" FROM dec
  UNION ALL
  SELECT id, text, url, lang, createdAt, author, retweeted, delivered_at FROM stored_posts),
v AS (SELECT *, to_json(struct_pack(id := id, text := text, url := url, lang := lang,
        createdAt := strftime(createdAt, '%Y-%m-%dT%H:%M:%SZ'), author := author,
        retweeted := retweeted))::VARCHAR AS value FROM c)
SELECT id, text, url, lang, createdAt, author, retweeted, CAST(createdAt AS DATE) AS created_date,
       delivered_at
FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, value DESC) = 1"""
