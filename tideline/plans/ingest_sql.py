"""Independent SQL (DuckDB dialect) stating what the ingest jobs return.

Each constant is an independent statement of one job's result over the ingest
tables registered as views under their own names. Tests run the Spark job
and the SQL on the same tables and compare the rows.
"""

# Usable pages, one per fetch_id, unwrapped to (page columns, pos, p).
PAGE_ELEMENTS_CTE = """
pages1 AS (SELECT DISTINCT ON (fetch_id) * FROM timeline_pages),
el AS (
  SELECT fetch_id, list_id, polled_at, landed_at, r.pos::INTEGER AS pos, data[r.pos + 1] AS p
  FROM pages1 t, LATERAL range(len(t.data)) r(pos)
  WHERE error IS NULL AND list_id IS NOT NULL AND polled_at IS NOT NULL AND data IS NOT NULL
)"""

# Raw creation time parsed as a UTC instant; null when it does not parse.
CREATED_AT_SQL = "try_strptime(p.created_at, '%a %b %d %H:%M:%S %z %Y')"

# A post is valid when its id is digits within 64 bits, it has a body and a time.
VALID_POST_SQL = f"""(coalesce(regexp_full_match(p.id_str, '[0-9]+'), false)
  AND TRY_CAST(p.id_str AS BIGINT) IS NOT NULL
  AND coalesce(p.full_text, p.text) IS NOT NULL
  AND {CREATED_AT_SQL} IS NOT NULL)"""

URL_SQL = "'https://twitter.com/' || coalesce(p.\"user\".screen_name, '') || '/status/' || p.id_str"

AUTHOR_SQL = """struct_pack(id := coalesce(p."user".id_str, ''), name := coalesce(p."user".name, ''),
  screen_name := coalesce(p."user".screen_name, ''), email := p."user".email)"""

# The wire JSON of raw post p.
WIRE_JSON_SQL = f"""to_json(struct_pack(
  id := p.id_str, text := coalesce(p.full_text, p.text), url := {URL_SQL}, lang := p.lang,
  createdAt := strftime({CREATED_AT_SQL}, '%Y-%m-%dT%H:%M:%SZ'),
  author := {AUTHOR_SQL}, retweeted := coalesce(p.retweeted, false)))::VARCHAR"""

# Valid deliveries with flattened fields, one per (fetch_id, pos).
DELIVERIES_CTE = f"""{PAGE_ELEMENTS_CTE},
vd AS (
  SELECT fetch_id, pos, list_id, polled_at, landed_at, p.id_str AS id,
         TRY_CAST(p.id_str AS BIGINT) AS id_num, coalesce(p.full_text, p.text) AS body,
         p.lang AS lang, {CREATED_AT_SQL} AS createdAt, coalesce(p.retweeted, false) AS retweeted,
         p."user" IS NOT NULL AS has_user, p."user".id_str AS user_id, p."user".name AS user_name,
         p."user".screen_name AS user_screen_name, p."user".email AS user_email, p
  FROM el WHERE {VALID_POST_SQL}
)"""

TIMELINE_SCAN_SQL = "SELECT fetch_id, list_id, polled_at, landed_at, error, data FROM timeline_pages"

TIMELINE_UNWRAP_SQL = """
SELECT fetch_id, list_id, polled_at, r.pos::INTEGER AS pos, data[r.pos + 1] AS post
FROM timeline_pages t, LATERAL range(len(t.data)) r(pos)
WHERE data IS NOT NULL"""

LANDED_PAGE_DEDUPE_SQL = """
SELECT DISTINCT ON (fetch_id) fetch_id, list_id, polled_at, landed_at, error, data
FROM timeline_pages"""

AUTHOR_RESOLVE_SQL = f"""WITH {PAGE_ELEMENTS_CTE}
SELECT fetch_id, pos, {AUTHOR_SQL} AS author FROM el"""

POST_PERMALINK_SQL = f"""WITH {PAGE_ELEMENTS_CTE}
SELECT fetch_id, pos, {URL_SQL} AS url FROM el"""

POST_NORMALIZE_SQL = f"""WITH {PAGE_ELEMENTS_CTE}
SELECT fetch_id, pos, list_id, polled_at, p.id_str AS id, coalesce(p.full_text, p.text) AS text,
       {URL_SQL} AS url, p.lang AS lang, {CREATED_AT_SQL} AS createdAt, {AUTHOR_SQL} AS author,
       coalesce(p.retweeted, false) AS retweeted
FROM el WHERE {VALID_POST_SQL}"""

POST_ENCODE_JSON_SQL = f"""WITH {PAGE_ELEMENTS_CTE}
SELECT fetch_id, pos, {WIRE_JSON_SQL} AS value FROM el WHERE {VALID_POST_SQL}"""

KEYED_RECORDS_SQL = f"""WITH {PAGE_ELEMENTS_CTE}
SELECT 'twitter_de_content' AS topic, {URL_SQL} AS key, {WIRE_JSON_SQL} AS value,
       polled_at AS timestamp
FROM el WHERE {VALID_POST_SQL}"""

INGEST_RECORDS_SQL = f"""WITH {PAGE_ELEMENTS_CTE}
SELECT 'twitter_de_content' AS topic, {URL_SQL} AS key, {WIRE_JSON_SQL} AS value,
       polled_at AS timestamp, []::STRUCT(key VARCHAR, value BLOB)[] AS headers
FROM el WHERE {VALID_POST_SQL}"""

# Registry attributes as headers: values as their UTF-8 bytes.
REGISTRY_HEADERS_SQL = """coalesce(list_transform(f.attributes,
  lambda a: struct_pack(key := a.key, value := encode(a.value))), [])"""

RECORD_HEADERS_SQL = f"""WITH {PAGE_ELEMENTS_CTE}
SELECT 'twitter_de_content' AS topic, {URL_SQL} AS key, {WIRE_JSON_SQL} AS value,
       el.polled_at AS timestamp, el.list_id,
       coalesce({REGISTRY_HEADERS_SQL}, []::STRUCT(key VARCHAR, value BLOB)[]) AS headers
FROM el LEFT JOIN followed_lists f ON f.list_id = el.list_id
WHERE {VALID_POST_SQL}"""

INGEST_REGISTERED_LISTS_SQL = f"""WITH {PAGE_ELEMENTS_CTE}
SELECT coalesce(f.topic, 'twitter_de_content') AS topic, {URL_SQL} AS key,
       {WIRE_JSON_SQL} AS value,
       coalesce({REGISTRY_HEADERS_SQL}, []::STRUCT(key VARCHAR, value BLOB)[]) AS headers,
       el.polled_at AS timestamp
FROM el JOIN followed_lists f ON f.list_id = el.list_id AND f.active
WHERE {VALID_POST_SQL}"""

INGEST_PAGES_TO_LOG_SQL = KEYED_RECORDS_SQL

TIMELINE_LATEST_N_SQL = f"""WITH {PAGE_ELEMENTS_CTE},
latest AS (
  SELECT list_id, p.id_str AS id_str, polled_at, p,
         row_number() OVER (PARTITION BY list_id, p.id_str
                            ORDER BY polled_at DESC, fetch_id DESC, pos ASC) AS rn
  FROM el WHERE {VALID_POST_SQL}
),
ranked AS (
  SELECT list_id, id_str, polled_at, p,
         row_number() OVER (PARTITION BY list_id ORDER BY TRY_CAST(id_str AS BIGINT) DESC) AS rank
  FROM latest WHERE rn = 1
)
SELECT list_id, rank::INTEGER AS rank, id_str, polled_at, p AS post FROM ranked WHERE rank <= 20"""

POLL_TICK_NEWEST_SQL = f"""WITH {PAGE_ELEMENTS_CTE},
recs AS (
  SELECT list_id, polled_at, p.id_str AS id, {URL_SQL} AS url, {WIRE_JSON_SQL} AS value
  FROM el WHERE {VALID_POST_SQL}
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY list_id, id ORDER BY polled_at DESC, value DESC) AS rn
  FROM recs
),
ranked AS (
  SELECT l.*, coalesce(f.page_size, 20) AS n,
         row_number() OVER (PARTITION BY l.list_id ORDER BY TRY_CAST(l.id AS BIGINT) DESC) AS rank
  FROM latest l LEFT JOIN followed_lists f ON f.list_id = l.list_id
  WHERE rn = 1
)
SELECT list_id, rank::INTEGER AS rank, 'twitter_de_content' AS topic, url AS key, value,
       polled_at AS timestamp
FROM ranked WHERE rank <= n"""

# Elements of good raw lines; json_valid guards every JSON function.
LINE_ELEMENTS_CTE = """
js AS (SELECT CASE WHEN json_valid(line) THEN line::JSON END AS j FROM page_lines),
good AS (SELECT j, TRY_CAST(j->>'polled_at' AS TIMESTAMPTZ) AS polled_at FROM js
         WHERE json_type(j) = 'OBJECT' AND j->>'error' IS NULL AND j->>'list_id' IS NOT NULL
           AND json_type(j, '$.data') = 'ARRAY' AND TRY_CAST(j->>'polled_at' AS TIMESTAMPTZ) IS NOT NULL),
le AS (SELECT polled_at, unnest(json_extract(j, '$.data[*]')) AS e FROM good),
lp AS (SELECT polled_at, struct_pack(id_str := e->>'id_str', text := e->>'text',
         full_text := e->>'full_text', lang := e->>'lang', created_at := e->>'created_at',
         retweeted := TRY_CAST(e->>'retweeted' AS BOOLEAN),
         "user" := CASE WHEN json_type(e, '$.user') = 'OBJECT' THEN struct_pack(
           id_str := e->'user'->>'id_str', name := e->'user'->>'name',
           screen_name := e->'user'->>'screen_name', email := e->'user'->>'email') END) AS p
       FROM le)"""

INGEST_JSON_LINES_SQL = f"""WITH {LINE_ELEMENTS_CTE}
SELECT 'twitter_de_content' AS topic, {URL_SQL} AS key, {WIRE_JSON_SQL} AS value,
       polled_at AS "timestamp"
FROM lp WHERE {VALID_POST_SQL}"""

INGEST_SOURCES_TO_TOPIC_SQL = f"""WITH {LINE_ELEMENTS_CTE}, {DELIVERIES_CTE}
SELECT 'twitter_de_content' AS topic, {URL_SQL} AS key, {WIRE_JSON_SQL} AS value
FROM lp WHERE {VALID_POST_SQL}
UNION ALL
SELECT 'twitter_de_content', {URL_SQL}, {WIRE_JSON_SQL} FROM vd"""
