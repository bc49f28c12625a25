"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

The tables are expected as views named after the raw exports. The statements
are written independently of the Spark plans, with window dedupes that those
avoid. Tests compare both.
"""

from __future__ import annotations

# Unicode White_Space characters, as a regular-expression class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _null_token(expr: str) -> str:
    return f"CASE WHEN ({expr}) IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE ({expr}) END"


def _date(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_ISO}) THEN TRY_CAST({col} AS DATE) END"


_EPISODES = (
    "COALESCE(CASE WHEN isfinite(TRY_CAST(episodes AS DOUBLE)) "
    "AND abs(TRY_CAST(episodes AS DOUBLE)) < 2147483648 "
    "THEN CAST(trunc(TRY_CAST(episodes AS DOUBLE)) AS INTEGER) END, 0)"
)

_TITLE_COLUMNS = f"""anime_id, title, TRY_CAST(score AS DECIMAL(4,2)) AS score,
    TRY_CAST("rank" AS INTEGER) AS mal_rank, TRY_CAST(popularity AS INTEGER) AS popularity,
    TRY_CAST(members AS INTEGER) AS members, synopsis,
    {_date('start_date')} AS start_date, {_date('end_date')} AS end_date, type,
    {_EPISODES} AS episodes, image_url"""


def titles_cte(order: str = "line_no") -> str:
    return f"""titles AS (
  SELECT {_TITLE_COLUMNS}
  FROM anime_raw WHERE anime_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY {order}) = 1)"""


_GENRE_SPLIT = f"string_split_regex(s, '{_WS}+')"

WAREHOUSE_CTES = f"""WITH
{titles_cte()},
genre_clean AS (
  SELECT line_no, anime_id, genre,
    CASE WHEN s IS NULL OR s IN ('', 'nan', 'NaN', 'None') THEN NULL
         WHEN len({_GENRE_SPLIT}) = 2 AND lower({_GENRE_SPLIT}[1]) = lower({_GENRE_SPLIT}[2]) THEN {_GENRE_SPLIT}[1]
         ELSE s END AS cleaned
  FROM (SELECT *, {_strip('genre')} AS s FROM anime_genres_raw)),
genre_names AS (
  SELECT lower(cleaned) AS genre_key, min(cleaned) AS genre_name
  FROM genre_clean WHERE cleaned IS NOT NULL GROUP BY 1),
genre_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY genre_name) AS INTEGER) AS genre_id, genre_key, genre_name FROM genre_names),
anime_genre_map AS (
  SELECT DISTINCT g.anime_id, d.genre_id, d.genre_name
  FROM genre_clean g JOIN genre_dim d ON lower(g.cleaned) = d.genre_key
  WHERE g.anime_id IN (SELECT anime_id FROM titles)),
ent_clean AS (
  SELECT line_no, entity_id, {_null_token(_strip('entity_type'))} AS entity_type,
         {_null_token(_strip('name'))} AS name, image_url
  FROM entities_raw),
entities AS (
  SELECT entity_id, entity_type, name, image_url FROM (
    SELECT * FROM ent_clean WHERE entity_id IS NOT NULL AND entity_type IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id, entity_type, name, image_url ORDER BY line_no) = 1)
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY line_no DESC) = 1),
routed AS (
  SELECT CASE lower(entity_type) WHEN 'character' THEN 'character_entity'
              WHEN 'voice_actor' THEN 'voice_actor' ELSE 'company' END AS target,
         entity_id AS id,
         CASE WHEN lower(entity_type) IN ('studio', 'producer') THEN entity_type END AS entity_type,
         name, image_url
  FROM entities WHERE lower(entity_type) IN ('character', 'voice_actor', 'studio', 'producer')),
raw_companies AS (
  SELECT company_id, entity_type, clean_name AS name, image_url FROM (
    SELECT min(line_no) AS first_line, entity_id AS company_id, entity_type, {_null_token('name')} AS clean_name, image_url
    FROM entities_raw WHERE entity_type IN ('studio', 'producer') AND entity_id IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY first_line DESC) = 1),
company AS (
  SELECT company_id, entity_type, name, image_url FROM raw_companies
  WHERE company_id NOT IN (SELECT id FROM routed WHERE target = 'company')
  UNION ALL SELECT id, entity_type, name, image_url FROM routed WHERE target = 'company'),
company_offered AS (
  SELECT line_no, anime_id, company_id, role FROM anime_companies_raw
  WHERE anime_id IS NOT NULL AND company_id IS NOT NULL AND role IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY anime_id, company_id, lower(role) ORDER BY line_no) = 1),
anime_company AS (
  SELECT anime_id, company_id, role FROM company_offered
  WHERE anime_id IN (SELECT anime_id FROM titles) AND company_id IN (SELECT company_id FROM raw_companies)),
character_offered AS (
  SELECT line_no, anime_id, character_id, role FROM anime_characters_raw
  WHERE anime_id IS NOT NULL AND character_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY anime_id, character_id ORDER BY line_no) = 1),
anime_character AS (
  SELECT anime_id, character_id, role FROM character_offered
  WHERE anime_id IN (SELECT anime_id FROM titles)
    AND character_id IN (SELECT id FROM routed WHERE target = 'character_entity')),
voice_offered AS (
  SELECT line_no, character_id, person_id, COALESCE(language, '') AS language FROM anime_voice_actors_raw
  WHERE character_id IS NOT NULL AND person_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY character_id, person_id, lower(COALESCE(language, '')) ORDER BY line_no) = 1),
anime_voice_actor AS (
  SELECT c.anime_id, v.character_id, v.person_id, v.language
  FROM voice_offered v JOIN anime_character c USING (character_id)
  WHERE v.person_id IN (SELECT id FROM routed WHERE target = 'voice_actor')),
genres_of AS (SELECT anime_id, count(DISTINCT genre_id) AS genres FROM anime_genre_map GROUP BY anime_id),
companies_of AS (
  SELECT anime_id, count(DISTINCT company_id) AS companies,
         count(DISTINCT company_id) FILTER (lower(role) = 'studio') AS studios,
         count(DISTINCT company_id) FILTER (lower(role) = 'producer') AS producers
  FROM anime_company GROUP BY anime_id),
voices_of AS (
  SELECT anime_id, count(DISTINCT person_id) AS persons,
         count(DISTINCT person_id) FILTER (lower(language) = 'japanese') AS japanese
  FROM anime_voice_actor GROUP BY anime_id),
feature_anime AS (
  SELECT anime_id, title, score, members, type, episodes, start_date, popularity,
         ifnull(genres, 0) AS genre_count, ifnull(companies, 0) AS company_count, ifnull(studios, 0) AS studio_count,
         ifnull(producers, 0) AS producer_count, ifnull(persons, 0) AS voice_actor_count,
         ifnull(japanese, 0) AS japanese_va_count
  FROM titles LEFT JOIN genres_of USING (anime_id) LEFT JOIN companies_of USING (anime_id)
  LEFT JOIN voices_of USING (anime_id)),
eda AS (
  SELECT *, CAST(year(start_date) AS INTEGER) AS year, ln(1 + CAST(members AS DOUBLE)) AS log_members
  FROM (SELECT * REPLACE (CASE anime_id WHEN 35129 THEN DATE '2003-01-01' WHEN 39226 THEN DATE '1983-01-01'
                                   ELSE start_date END AS start_date) FROM feature_anime))
"""


def _q(body: str) -> str:
    return WAREHOUSE_CTES + body


LOAD_TITLES = _q("SELECT * FROM titles")
LEGACY_LOAD_TITLES = "WITH " + titles_cte("line_no DESC") + "\nSELECT * FROM titles"
LOAD_GENRES = _q("SELECT anime_id, genre_id, genre_name FROM anime_genre_map")
LOAD_ENTITIES = _q("SELECT * FROM entities")
ROUTE_ENTITIES = _q("SELECT * FROM routed")
LOAD_COMPANIES = _q("SELECT * FROM anime_company")
LOAD_CHARACTERS = _q("SELECT * FROM anime_character")
LOAD_VOICE_ACTORS = _q("SELECT * FROM anime_voice_actor")
BUILD_FEATURE_TABLE = _q("SELECT * FROM feature_anime")
EDA_EXPORT = _q("SELECT * FROM eda")

GENRE_NAME_CLEANING = _q("""
SELECT g.genre AS raw_genre, any_value(g.cleaned) AS cleaned, any_value(n.genre_name) AS genre_name,
       CAST(count(*) AS BIGINT) AS rows
FROM genre_clean g LEFT JOIN genre_names n ON lower(g.cleaned) = n.genre_key
WHERE g.genre IS NOT NULL GROUP BY g.genre""")

SUMMARY_BY_TYPE = _q("""
SELECT min(type) AS type, CAST(count(*) AS BIGINT) AS cnt, avg(CAST(score AS DOUBLE)) AS avg_score,
       avg(CAST(members AS DOUBLE)) AS avg_members
FROM titles GROUP BY lower(type) ORDER BY cnt DESC, type ASC NULLS LAST""")

SUMMARY_BY_GENRE_COUNT = _q("""
SELECT genre_count, CAST(count(*) AS BIGINT) AS cnt, avg(CAST(score AS DOUBLE)) AS avg_score,
       avg(CAST(members AS DOUBLE)) AS avg_members
FROM feature_anime WHERE score IS NOT NULL GROUP BY genre_count ORDER BY genre_count""")

SUMMARY_BY_CAST_SIZE = _q("""
SELECT CASE WHEN voice_actor_count < 5 THEN '<5' WHEN voice_actor_count BETWEEN 5 AND 9 THEN '5-9'
            WHEN voice_actor_count BETWEEN 10 AND 19 THEN '10-19' ELSE '20+' END AS va_bucket,
       CAST(count(*) AS BIGINT) AS cnt, avg(CAST(score AS DOUBLE)) AS avg_score,
       avg(CAST(members AS DOUBLE)) AS avg_members
FROM feature_anime WHERE score IS NOT NULL GROUP BY 1 ORDER BY cnt DESC, va_bucket""")

TOP_STUDIOS_BY_VOLUME = _q("""
SELECT min(c.name) AS name, CAST(count(*) AS BIGINT) AS cnt
FROM anime_company l JOIN company c USING (company_id)
WHERE lower(l.role) = 'studio'
GROUP BY lower(c.name) ORDER BY cnt DESC, name ASC NULLS LAST LIMIT 10""")

TOP_STUDIOS_BY_SCORE = _q("""
SELECT min(c.name) AS name, CAST(count(*) AS BIGINT) AS cnt, avg(CAST(t.score AS DOUBLE)) AS avg_score
FROM anime_company l JOIN company c USING (company_id) JOIN titles t USING (anime_id)
WHERE lower(l.role) = 'studio' AND t.score IS NOT NULL
GROUP BY lower(c.name) HAVING count(*) >= 10
ORDER BY avg_score DESC, name ASC NULLS LAST LIMIT 15""")

TITLES_MISSING_START_DATE = _q(
    "SELECT anime_id, title, type, score FROM feature_anime WHERE start_date IS NULL")

PREVIEW_TITLES = _q(
    "SELECT anime_id, title, score, members, type FROM feature_anime ORDER BY anime_id LIMIT 5")

YEARLY_POPULARITY_TREND = _q("""
SELECT year, CAST(count(*) AS BIGINT) AS titles, avg(log_members) AS mean_log_members
FROM eda WHERE year IS NOT NULL GROUP BY year ORDER BY year""")

# ---------------------------------------------------------------- exploration
_DESCRIBED = ["anime_id", "score", "members", "episodes", "popularity", "genre_count", "company_count",
              "studio_count", "producer_count", "voice_actor_count", "japanese_va_count", "year", "log_members"]
_CORRELATED = ["score", "log_members", "genre_count", "company_count", "studio_count", "producer_count",
               "voice_actor_count", "japanese_va_count", "year"]

DESCRIBE_FEATURES = _q(",\nlong AS (\n" + "\n  UNION ALL ".join(
    f"SELECT {i} AS pos, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM eda WHERE {c} IS NOT NULL"
    for i, c in enumerate(_DESCRIBED)) + ")\n" + """
SELECT column_name, CAST(count(*) AS BIGINT) AS count, avg(value) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM long GROUP BY column_name, pos ORDER BY pos""")

LOG_MEMBERS_BOX_STATS = _q(""",
grp AS (
  SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS type, log_members AS v FROM eda WHERE log_members IS NOT NULL
  UNION ALL
  SELECT 'type', type, log_members FROM eda WHERE log_members IS NOT NULL AND type IS NOT NULL),
q AS (
  SELECT scope, type, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3
  FROM grp GROUP BY scope, type)
SELECT g.scope, g.type, CAST(count(*) AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q.q1 - 1.5 * (q.q3 - q.q1) OR v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT)
         AS outliers
FROM grp g JOIN q ON g.scope = q.scope AND g.type IS NOT DISTINCT FROM q.type
GROUP BY g.scope, g.type, q.q1, q.median, q.q3""")

FEATURE_CORRELATIONS = _q("\n" + "\nUNION ALL ".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, CAST(regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS BIGINT) AS n,
  CASE WHEN regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) >= 2
        AND regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
        AND regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))
            / sqrt(regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))
                   * regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))))) END AS r
FROM eda""" for a in _CORRELATED for b in _CORRELATED))

COUNT_POPULARITY_DENSITY = _q("""
SELECT measure, x, y_bin, CAST(count(*) AS BIGINT) AS titles FROM (
  SELECT 'genre_count' AS measure, genre_count AS x, floor(log_members / 0.5) * 0.5 AS y_bin
  FROM eda WHERE log_members IS NOT NULL
  UNION ALL
  SELECT 'producer_count', producer_count, floor(log_members / 0.5) * 0.5 FROM eda WHERE log_members IS NOT NULL)
GROUP BY ALL""")

# ---------------------------------------------------------------- quality
_PROBLEMS = [
    ("duplicate_id", "line_no > min(line_no) OVER (PARTITION BY anime_id)"),
    ("end_date_unparsed", f"end_date IS NOT NULL AND {_date('end_date')} IS NULL"),
    ("episodes_not_numeric", "episodes IS NOT NULL AND TRY_CAST(episodes AS DOUBLE) IS NULL"),
    ("image_url_too_long", "length(image_url) > 500"),
    ("score_out_of_range", "score < 0 OR score > 10"),
    ("start_date_unparsed", f"start_date IS NOT NULL AND {_date('start_date')} IS NULL"),
    ("title_too_long", "length(title) > 255"),
    ("type_missing", "type IS NULL"),
]

VALIDATE_RAW_TITLES = ("SELECT line_no, anime_id, problems FROM (SELECT line_no, anime_id, list_filter([" + ", ".join(
    f"CASE WHEN {cond} THEN '{name}' END" for name, cond in _PROBLEMS) +
    "], lambda x: x IS NOT NULL) AS problems FROM anime_raw) WHERE len(problems) > 0")

CONSTRAINT_VIOLATIONS = _q(""",
rules AS (
  SELECT 'anime_raw' AS table_name, 'anime_id' AS column_name, 'duplicate_key' AS rule,
         count(*) - count(DISTINCT anime_id) AS violations FROM anime_raw WHERE anime_id IS NOT NULL
  UNION ALL SELECT 'anime_raw', 'title', 'not_null', count(*) FILTER (WHERE title IS NULL) FROM anime_raw
  UNION ALL SELECT 'anime_raw', 'title', 'max_length_255', count(*) FILTER (WHERE length(title) > 255) FROM anime_raw
  UNION ALL SELECT 'anime_raw', 'type', 'max_length_50', count(*) FILTER (WHERE length(type) > 50) FROM anime_raw
  UNION ALL SELECT 'anime_raw', 'image_url', 'max_length_500', count(*) FILTER (WHERE length(image_url) > 500)
            FROM anime_raw
  UNION ALL SELECT 'anime_raw', 'score', 'decimal_4_2', count(*) FILTER (WHERE abs(score) >= 100) FROM anime_raw
  UNION ALL SELECT 'entities_raw', 'entity_id', 'duplicate_key', count(*) - count(DISTINCT entity_id)
            FROM entities_raw WHERE entity_id IS NOT NULL
  UNION ALL SELECT 'entities_raw', 'name', 'max_length_255', count(*) FILTER (WHERE length(name) > 255)
            FROM entities_raw
  UNION ALL SELECT 'entities_raw', 'image_url', 'max_length_500', count(*) FILTER (WHERE length(image_url) > 500)
            FROM entities_raw
  UNION ALL SELECT 'entities_raw', 'entity_type', 'max_length_50', count(*) FILTER (WHERE length(entity_type) > 50)
            FROM entities_raw
  UNION ALL SELECT 'anime_genres_raw', 'genre', 'max_length_100', count(*) FILTER (WHERE length(cleaned) > 100)
            FROM genre_clean
  UNION ALL SELECT 'anime_voice_actors_raw', 'language', 'max_length_50',
            count(*) FILTER (WHERE length(language) > 50) FROM anime_voice_actors_raw)
SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM rules""")

ORPHAN_LINK_REJECTS = _q(""",
genre_offered AS (
  SELECT min(g.line_no) AS line_no, g.anime_id, d.genre_id
  FROM genre_clean g JOIN genre_dim d ON lower(g.cleaned) = d.genre_key
  WHERE g.anime_id IS NOT NULL GROUP BY g.anime_id, d.genre_id),
flagged AS (
  SELECT 'anime_genre_map' AS bridge, line_no,
         [CASE WHEN anime_id NOT IN (SELECT anime_id FROM titles) THEN 'title' END] AS m
  FROM genre_offered
  UNION ALL
  SELECT 'anime_company', line_no,
         [CASE WHEN company_id NOT IN (SELECT company_id FROM raw_companies) THEN 'company' END,
          CASE WHEN anime_id NOT IN (SELECT anime_id FROM titles) THEN 'title' END]
  FROM company_offered
  UNION ALL
  SELECT 'anime_character', line_no,
         [CASE WHEN character_id NOT IN (SELECT id FROM routed WHERE target = 'character_entity')
               THEN 'character' END,
          CASE WHEN anime_id NOT IN (SELECT anime_id FROM titles) THEN 'title' END]
  FROM character_offered
  UNION ALL
  SELECT 'anime_voice_actor', line_no,
         [CASE WHEN person_id NOT IN (SELECT id FROM routed WHERE target = 'voice_actor') THEN 'person' END,
          CASE WHEN character_id NOT IN (SELECT character_id FROM anime_character) THEN 'title' END]
  FROM voice_offered)
SELECT bridge, line_no, missing FROM (
  SELECT bridge, line_no, list_filter(m, lambda x: x IS NOT NULL) AS missing FROM flagged)
WHERE len(missing) > 0""")

ENTITY_NAME_CONFLICTS = _q("""
SELECT c.entity_id, list_sort(list(DISTINCT c.name)) AS names, any_value(e.name) AS kept_name
FROM ent_clean c LEFT JOIN entities e USING (entity_id)
WHERE c.entity_id IS NOT NULL AND c.entity_type IS NOT NULL AND c.name IS NOT NULL
GROUP BY c.entity_id HAVING count(DISTINCT c.name) >= 2""")

CROSS_TYPE_ID_COLLISIONS = _q("""
SELECT c.entity_id, list_sort(list(DISTINCT lower(c.entity_type))) AS types,
       any_value(lower(e.entity_type)) AS kept_type
FROM ent_clean c LEFT JOIN entities e USING (entity_id)
WHERE c.entity_id IS NOT NULL AND c.entity_type IS NOT NULL AND c.name IS NOT NULL
GROUP BY c.entity_id HAVING count(DISTINCT lower(c.entity_type)) >= 2""")

_TITLE_RAW_COLUMNS = ["title", "score", "rank", "popularity", "members", "synopsis", "start_date", "end_date",
                      "type", "episodes", "image_url", "scraped_at"]

TITLE_RESCRAPE_CHANGES = ("""WITH per AS (
  SELECT anime_id, CAST(count(*) AS BIGINT) AS rows, min(line_no) AS first_line, max(line_no) AS last_line,
  list_filter([""" + ", ".join(
    f"CASE WHEN count(DISTINCT \"{c}\") + max(CASE WHEN \"{c}\" IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
    for c in sorted(_TITLE_RAW_COLUMNS)) + """], lambda x: x IS NOT NULL) AS changed
  FROM anime_raw GROUP BY anime_id HAVING count(*) > 1),
versions AS (
  SELECT anime_id, CAST(count(*) AS BIGINT) AS versions FROM (SELECT DISTINCT anime_id, """ +
    ", ".join(f'"{c}"' for c in _TITLE_RAW_COLUMNS) + """ FROM anime_raw) GROUP BY anime_id)
SELECT anime_id, rows, versions, changed, first_line, last_line FROM per JOIN versions USING (anime_id)""")

LATE_SCRAPE_DETECTION = """SELECT line_no, anime_id, scraped_at, newer_seen FROM (
  SELECT line_no, anime_id, scraped_at,
         max(scraped_at) OVER (PARTITION BY anime_id ORDER BY line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_seen
  FROM anime_raw WHERE anime_id IS NOT NULL)
WHERE newer_seen > scraped_at"""

# ---------------------------------------------------------------- legacy loads
LEGACY_BULK_LOAD_CHARACTERS = _q("""
SELECT anime_id, character_id, COALESCE(role, '') AS role FROM character_offered
WHERE anime_id IN (SELECT anime_id FROM titles)
  AND character_id IN (SELECT id FROM routed WHERE target = 'character_entity')""")

LEGACY_BACKFILL_VOICE_TITLES = _q("""
SELECT v.character_id, v.person_id, v.language, c.anime_id
FROM (SELECT DISTINCT character_id, person_id, language FROM anime_voice_actors_raw
      WHERE character_id IS NOT NULL AND person_id IS NOT NULL) v
LEFT JOIN (SELECT character_id, min(anime_id) AS anime_id FROM anime_character GROUP BY character_id) c
USING (character_id)""")

INCREMENTAL_TITLE_UPSERT = f"""WITH
stored AS (
  SELECT {_TITLE_COLUMNS} FROM anime_raw
  WHERE anime_id IS NOT NULL AND scraped_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY line_no) = 1),
batch AS (
  SELECT {_TITLE_COLUMNS} FROM anime_raw
  WHERE anime_id IS NOT NULL AND NOT (scraped_at < TIMESTAMPTZ '2024-07-01 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY line_no) = 1)
SELECT * FROM stored WHERE anime_id NOT IN (SELECT anime_id FROM batch)
UNION ALL SELECT * FROM batch"""

STREAM_TITLE_SNAPSHOTS = f"""SELECT {_TITLE_COLUMNS}, scraped_at FROM anime_raw WHERE anime_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY scraped_at DESC, line_no DESC) = 1"""

STREAM_FEATURE_COUNTS = _q("""
SELECT anime_id, genre_count, company_count, studio_count, producer_count, voice_actor_count, japanese_va_count
FROM feature_anime""")

# ---------------------------------------------------------------- insights
GENRE_POPULARITY_SUMMARY = _q("""
SELECT g.genre_id, g.genre_name, CAST(count(*) AS BIGINT) AS titles, CAST(count(e.score) AS BIGINT) AS scored_titles,
       avg(CAST(e.score AS DOUBLE)) AS avg_score, avg(e.log_members) AS avg_log_members
FROM anime_genre_map g JOIN eda e USING (anime_id) GROUP BY g.genre_id, g.genre_name""")

GENRE_COOCCURRENCE = _q("""
SELECT a.genre_id AS genre_a, b.genre_id AS genre_b, CAST(count(*) AS BIGINT) AS titles
FROM anime_genre_map a JOIN anime_genre_map b ON a.anime_id = b.anime_id AND a.genre_id < b.genre_id
GROUP BY 1, 2""")

VOICE_ACTOR_WORKLOAD = _q("""
SELECT v.person_id, any_value(p.name) AS name, CAST(count(DISTINCT v.anime_id) AS BIGINT) AS titles,
       CAST(count(DISTINCT v.character_id) AS BIGINT) AS characters, list_sort(list(DISTINCT v.language)) AS languages
FROM anime_voice_actor v LEFT JOIN (SELECT id, name FROM routed WHERE target = 'voice_actor') p ON p.id = v.person_id
GROUP BY v.person_id""")

STUDIO_PRODUCER_OVERLAP = _q(""",
flags AS (
  SELECT company_id, anime_id, max(CASE WHEN lower(role) = 'studio' THEN 1 ELSE 0 END) AS s,
         max(CASE WHEN lower(role) = 'producer' THEN 1 ELSE 0 END) AS p
  FROM anime_company GROUP BY company_id, anime_id)
SELECT company_id, CAST(sum(s * p) AS BIGINT) AS both_titles, CAST(sum(s) AS BIGINT) AS studio_titles,
       CAST(sum(p) AS BIGINT) AS producer_titles
FROM flags GROUP BY company_id HAVING sum(s * p) > 0""")

LANGUAGE_COVERAGE_BY_YEAR = _q(""",
per_title AS (
  SELECT anime_id, max(CASE WHEN language <> '' AND lower(language) <> 'japanese' THEN 1 ELSE 0 END) AS d
  FROM anime_voice_actor GROUP BY anime_id)
SELECT e.year, CAST(count(*) AS BIGINT) AS titles, CAST(count(p.d) AS BIGINT) AS voiced,
       CAST(COALESCE(sum(p.d), 0) AS BIGINT) AS dubbed,
       CASE WHEN count(p.d) > 0 THEN COALESCE(sum(p.d), 0) / count(p.d) END AS dubbed_share
FROM eda e LEFT JOIN per_title p USING (anime_id) WHERE e.year IS NOT NULL GROUP BY e.year""")

CHARACTER_TITLE_SPAN = _q("""
SELECT c.character_id, CAST(count(DISTINCT c.anime_id) AS BIGINT) AS titles, min(e.year) AS first_year,
       max(e.year) AS last_year
FROM anime_character c LEFT JOIN eda e USING (anime_id)
GROUP BY c.character_id HAVING count(DISTINCT c.anime_id) >= 2""")

STUDIO_YEARLY_OUTPUT = _q("""
SELECT s.company_id, e.year, CAST(count(*) AS BIGINT) AS titles, avg(CAST(e.score AS DOUBLE)) AS avg_score
FROM (SELECT DISTINCT company_id, anime_id FROM anime_company WHERE lower(role) = 'studio') s
JOIN eda e USING (anime_id) GROUP BY s.company_id, e.year""")

TYPE_YEAR_SUMMARY = _q("""
SELECT type, year, CAST(count(*) AS BIGINT) AS titles, avg(log_members) AS avg_log_members
FROM eda GROUP BY type, year""")

TITLE_CAST_LANGUAGE_MIX = _q("""
SELECT anime_id, language, CAST(count(DISTINCT person_id) AS BIGINT) AS persons
FROM anime_voice_actor GROUP BY anime_id, language""")

APPROX_TOP_VOICE_ACTORS = _q("""
SELECT person_id, CAST(count(DISTINCT anime_id) AS BIGINT) AS titles
FROM anime_voice_actor GROUP BY person_id ORDER BY titles DESC, person_id LIMIT 20""")

# ---------------------------------------------------------------- model data
_MODEL_ROWS = """model_rows AS (
  SELECT anime_id FROM feature_anime
  WHERE members IS NOT NULL AND score IS NOT NULL AND start_date IS NOT NULL AND type IS NOT NULL
    AND ln(1 + CAST(members AS DOUBLE)) IS NOT NULL),
ordered AS (
  SELECT anime_id, row_number() OVER (ORDER BY md5('42:' || CAST(anime_id AS VARCHAR))) AS pos,
         count(*) OVER () AS n
  FROM model_rows)"""

TRAIN_TEST_SPLIT = _q(",\n" + _MODEL_ROWS + """
SELECT anime_id, CASE WHEN pos <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM ordered""")

CV_FOLDS = _q(",\n" + _MODEL_ROWS + """,
train AS (
  SELECT anime_id, pos - CAST(ceil(0.2 * n) AS BIGINT) - 1 AS r, n - CAST(ceil(0.2 * n) AS BIGINT) AS m
  FROM ordered WHERE pos > ceil(0.2 * n))
SELECT anime_id, CAST(CASE WHEN r < (m % 5) * (m // 5 + 1) THEN r // (m // 5 + 1)
                           ELSE (m % 5) + (r - (m % 5) * (m // 5 + 1)) // (m // 5) END AS INTEGER) AS fold
FROM train""")

# ---------------------------------------------------------------- raw profile
def _profile_sql() -> str:
    from marquee.sources.raw import RAW_SCHEMAS
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for pos, field in enumerate(schema.fields, start=1):
            parts.append(
                f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, CAST({pos} AS INTEGER) AS position, "
                f"'{field.dataType.simpleString()}' AS data_type, CAST(count(*) AS BIGINT) AS rows, "
                f'CAST(count("{field.name}") AS BIGINT) AS non_null FROM {table}')
    return "\nUNION ALL ".join(parts)


PROFILE_RAW_TABLES = _profile_sql()

TITLE_VERSION_HISTORY = """
WITH by_time AS (
  SELECT *, row(title, score, "rank", popularity, members, synopsis, start_date, end_date, type, episodes, image_url) AS content
  FROM anime_raw WHERE anime_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY anime_id, scraped_at ORDER BY line_no DESC) = 1),
starts AS (
  SELECT * FROM by_time
  QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY scraped_at) = 1
       OR content IS DISTINCT FROM lag(content) OVER (PARTITION BY anime_id ORDER BY scraped_at))
SELECT anime_id, CAST(row_number() OVER w AS INTEGER) AS version, scraped_at AS valid_from, lead(scraped_at) OVER w AS valid_to,
       title, score, members, members - lag(members) OVER w AS members_gained
FROM starts WINDOW w AS (PARTITION BY anime_id ORDER BY scraped_at)"""

LOAD_REJECTS = _q("""
, candidates AS (
  SELECT 'anime_genre_map' AS table_name, min(line_no) AS line_no, anime_id, NULL AS company_id, NULL AS character_id,
         NULL AS person_id, genre_name AS label,
         list_filter([CASE WHEN anime_id NOT IN (SELECT anime_id FROM titles) THEN 'title' END], lambda x: x IS NOT NULL) AS missing
  FROM genre_clean JOIN genre_dim ON lower(cleaned) = genre_key WHERE anime_id IS NOT NULL GROUP BY anime_id, genre_name
  UNION ALL
  SELECT 'anime_company', line_no, anime_id, company_id, NULL, NULL, role,
         list_filter([CASE WHEN company_id NOT IN (SELECT company_id FROM raw_companies) THEN 'company' END,
                      CASE WHEN anime_id NOT IN (SELECT anime_id FROM titles) THEN 'title' END], lambda x: x IS NOT NULL)
  FROM company_offered
  UNION ALL
  SELECT 'anime_character', line_no, anime_id, NULL, character_id, NULL, role,
         list_filter([CASE WHEN character_id NOT IN (SELECT id FROM routed WHERE target = 'character_entity') THEN 'character' END,
                      CASE WHEN anime_id NOT IN (SELECT anime_id FROM titles) THEN 'title' END], lambda x: x IS NOT NULL)
  FROM character_offered
  UNION ALL
  SELECT 'anime_voice_actor', line_no, NULL, NULL, character_id, person_id, language,
         list_filter([CASE WHEN character_id NOT IN (SELECT id FROM routed WHERE target = 'character_entity') THEN 'character' END,
                      CASE WHEN person_id NOT IN (SELECT id FROM routed WHERE target = 'voice_actor') THEN 'person' END,
                      CASE WHEN character_id NOT IN (SELECT character_id FROM anime_character) THEN 'title' END], lambda x: x IS NOT NULL)
  FROM voice_offered)
SELECT * FROM candidates WHERE len(missing) > 0""")
