"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each constant is a query over the input tables registered as views under their own
names (profiles, regions, job_categories, demand_counts, term_vectors, result_pages,
submissions). The tests run them in DuckDB and compare with the Spark jobs. Lists in
DuckDB start at 1, and its `log` is base 10, so natural logs are written `ln`.
"""

from __future__ import annotations

LATEST = """
latest AS (
  SELECT * FROM profiles
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
)"""

TITLE = "lower(coalesce(experience[1].title, position))"

KEYWORDS = ("avp|board|cdo|ceo|cfo|chair|chairman|chairwoman|chancellor|chief|cio|cmo|coo|cpo|cro|cso|"
            "cto|dean|director|evp|executive|head|partner|president|principal|provost|rvp|senior|svp|"
            "treasurer|vp")


def _hits(text: str) -> str:
    return (f"coalesce(len(list_filter(string_split(lower({text}), ' '), "
            f"lambda x: regexp_matches(x, '{KEYWORDS}'))), 0)")


FILLED = """(
  (about IS NOT NULL AND about <> '[]')::INT + (city IS NOT NULL AND city <> '[]')::INT
  + (country_code IS NOT NULL AND country_code <> '[]')::INT + (current_company IS NOT NULL)::INT
  + (education IS NOT NULL AND len(education) > 0)::INT + (experience IS NOT NULL AND len(experience) > 0)::INT
  + (followers IS NOT NULL)::INT + (id IS NOT NULL)::INT
  + (languages IS NOT NULL AND len(languages) > 0)::INT + (name IS NOT NULL AND name <> '[]')::INT
  + (position IS NOT NULL AND position <> '[]')::INT + (posts IS NOT NULL AND len(posts) > 0)::INT
  + (recommendations_count IS NOT NULL)::INT)"""

SUGGESTIONS = """list_filter([
  CASE WHEN len(education) = 0 THEN 'no_education' END,
  CASE WHEN current_company IS NULL THEN 'no_company' END,
  CASE WHEN len(languages) = 0 THEN 'no_languages' END,
  CASE WHEN len(posts) = 0 THEN 'no_posts' END,
  CASE WHEN recommendations_count = 0 THEN 'no_recommendations' END,
  CASE WHEN position IS NULL THEN 'no_position' END,
  CASE WHEN followers < 20 THEN 'low_followers' END,
  CASE WHEN len(experience) = 0 THEN 'no_experience' END], lambda x: x IS NOT NULL)"""

TOKENS = """CASE WHEN {t} <> '' AND regexp_replace({t}, '\\s+$', '') = '' THEN []::VARCHAR[]
       ELSE string_split_regex(regexp_replace({t}, '\\s+$', ''), '\\s') END"""

STORED = """
stored AS (
  SELECT regexp_replace(regexp_replace(file_name, '^results_', ''), '\\.csv$', '') AS state,
         job AS category,
         CASE WHEN NOT regexp_matches(count, '\\.[0-9]*[1-9][0-9]*\\s*$')
               AND TRY_CAST(replace(count, ',', '') AS DECIMAL(38, 6))
                   = floor(TRY_CAST(replace(count, ',', '') AS DECIMAL(38, 6)))
              THEN TRY_CAST(replace(count, ',', '') AS DECIMAL(38, 6))::BIGINT END AS job_count
  FROM demand_counts
)"""

DEMAND = STORED + """,
demand AS (
  SELECT state, category, count(*) AS rows, avg(log2(coalesce(job_count, 0) + 1) + 1) AS demand
  FROM stored GROUP BY state, category
)"""

TITLE_MAP = LATEST + f""",
titles AS (SELECT DISTINCT {TITLE} AS title FROM latest WHERE {TITLE} IS NOT NULL),
tok AS (SELECT title, {TOKENS.format(t='title')} AS tokens FROM titles),
tv AS (SELECT DISTINCT term, vector FROM term_vectors WHERE space = 'title'),
occ AS (SELECT title, len(tokens) AS n, unnest(tokens) AS term FROM tok),
known AS (SELECT o.title, o.n, v.vector FROM occ o JOIN tv v ON o.term = v.term),
elem AS (
  SELECT k.title, k.n, g.i, sum(k.vector[g.i]) AS s
  FROM known k, range(1, 201) g(i) GROUP BY k.title, k.n, g.i
),
title_vec AS (SELECT title, list(s / n ORDER BY i) AS vec FROM elem GROUP BY title, n),
cat_vec AS (
  SELECT c.category, v.vector AS vec FROM job_categories c LEFT JOIN tv v ON lower(c.category) = v.term
),
sims AS (
  SELECT t.title, c.category,
         CASE WHEN tv2.vec IS NULL OR c.vec IS NULL THEN NULL
              WHEN list_dot_product(tv2.vec, tv2.vec) = 0 OR list_dot_product(c.vec, c.vec) = 0 THEN NULL
              ELSE list_dot_product(tv2.vec, c.vec)
                   / (sqrt(list_dot_product(tv2.vec, tv2.vec)) * sqrt(list_dot_product(c.vec, c.vec)))
         END AS similarity
  FROM titles t CROSS JOIN cat_vec c LEFT JOIN title_vec tv2 ON tv2.title = t.title
),
title_map AS (
  SELECT title, category, similarity FROM sims
  QUALIFY row_number() OVER (PARTITION BY title
                             ORDER BY similarity IS NULL, round(similarity, 9) DESC, category) = 1
)"""

def _scoring_ctes(source: str) -> str:
    """CTEs base, scored and tiers that score the rows of relation `source`."""
    return f"""
base AS (
  SELECT l.*, {TITLE} AS title, string_split(city, ', ')[2] AS state,
         {_hits('position')} AS position_hits, {_hits('experience[1].title')} AS title_hits,
         round({FILLED} / 13.0 * 100, 2) AS filled_pct
  FROM {source} l
),
scored AS (
  SELECT b.*, coalesce(m.category, 'Miscellaneous') AS category,
         coalesce(d.demand, 1.0) AS demand,
         (b.position_hits + b.title_hits + 4) / 2.0 AS seniority,
         ln(b.followers / (((b.position_hits + b.title_hits + 4) / 2.0 + coalesce(d.demand, 1.0)) / 2) + 1)
           * b.filled_pct / 20 AS score
  FROM base b
  LEFT JOIN title_map m ON m.title = b.title
  LEFT JOIN demand d ON d.state = b.state AND d.category = coalesce(m.category, 'Miscellaneous')
  WHERE b.state IS NOT NULL
),
tiers AS (
  SELECT *, CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score < 5 THEN 0 WHEN score < 10 THEN 1
                 WHEN score < 15 THEN 2 WHEN score < 20 THEN 3 ELSE 4 END AS tier
  FROM scored
)"""


SCORED = TITLE_MAP + "," + DEMAND.lstrip() + "," + _scoring_ctes("latest")

CURRENT_JOBS = "WITH" + LATEST + """
SELECT id, name, city, position, current_company.name AS company, experience[1].title AS job_title
FROM latest"""

NORMALIZE_TITLES = "WITH" + LATEST + f"""
SELECT id, {TITLE} AS title, coalesce({TITLE}, '') AS title_for_matching FROM latest"""

PROFILE_STATES = "WITH" + LATEST + """
SELECT id, city, string_split(city, ', ')[2] AS state,
       coalesce(string_split(city, ', ')[2] IN (SELECT state FROM regions), false) AS known_state
FROM latest"""

PROFILE_TEXT = "WITH" + LATEST + """
SELECT id, CASE WHEN coalesce(about, '') || ' ' || coalesce(position, '') = ' ' THEN 'No Info'
                ELSE coalesce(about, '') || ' ' || coalesce(position, '') END AS text
FROM latest"""

EDUCATION_TEXT = "WITH" + LATEST + """
SELECT id,
  CASE WHEN coalesce(len(education), 0) = 0 THEN ''
       ELSE coalesce(regexp_replace(regexp_replace(split_part(education[1].degree, ', ', 1), '^\\[', ''),
                                    '\\]$', ''), 'null')
            || ' in ' || coalesce(education[1].field, 'null') || ' from ' || coalesce(education[1].title, 'null')
  END AS education_text
FROM latest"""

PROFILE_COUNT_FEATURES = "WITH" + LATEST + """
SELECT id, coalesce(len(education), 0)::INT AS education_count, coalesce(len(experience), 0)::INT AS experience_count,
       coalesce(len(languages), 0)::INT AS language_count, coalesce(followers, 0) AS followers,
       coalesce(recommendations_count, 0) AS recommendations
FROM latest"""

PROFILE_COMPLETENESS = "WITH" + LATEST + f"""
SELECT id, {FILLED}::INT AS filled_fields, round({FILLED} / 13.0 * 100, 2) AS filled_pct FROM latest"""

SENIORITY_INDEX = "WITH" + LATEST + f"""
SELECT id, {_hits('position')}::INT AS position_hits, {_hits('experience[1].title')}::INT AS title_hits,
       ({_hits('position')} + {_hits('experience[1].title')} + 4) / 2.0 AS seniority
FROM latest"""

PROFILE_SUGGESTIONS = "WITH" + LATEST + f"""
SELECT id, {SUGGESTIONS} AS suggestions FROM latest"""

COMPLETENESS_BY_COUNTRY = "WITH" + LATEST + f"""
SELECT country_code, count(*) AS profiles, avg(round({FILLED} / 13.0 * 100, 2)) AS mean_filled_pct,
       sum(({FILLED} = 13)::INT)::BIGINT AS full_profiles
FROM latest GROUP BY country_code"""

DEMAND_GRID = """
SELECT r.state, c.category FROM (SELECT DISTINCT state FROM regions) r CROSS JOIN job_categories c"""

COMBINE_STATE_RESULTS = "WITH" + STORED + """
SELECT state, category, job_count FROM stored"""

STATE_CATEGORY_DEMAND = "WITH" + DEMAND + """
SELECT state, category, rows, demand FROM demand"""

PENDING_DEMAND_CELLS = "WITH" + STORED + """
SELECT r.state, c.category FROM (SELECT DISTINCT state FROM regions) r CROSS JOIN job_categories c
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.state = r.state AND s.category = c.category
                  AND s.job_count IS NOT NULL)"""

TITLE_CATEGORY_SIMILARITIES = "WITH" + TITLE_MAP + """
SELECT title, category, similarity FROM sims"""

CLASSIFY_JOB_TITLES = "WITH" + TITLE_MAP + """
SELECT title, category, similarity FROM title_map"""

SCORE_PROFILES = "WITH" + SCORED + """
SELECT id, name, city, position, followers, category, state, demand, seniority, filled_pct, score FROM scored"""

PROFILE_SCORE_TIERS = "WITH" + SCORED + """
SELECT id, score, tier,
       CASE tier WHEN 0 THEN 'bad' WHEN 1 THEN 'below average' WHEN 2 THEN 'average'
                 WHEN 3 THEN 'above average' WHEN 4 THEN 'good' END AS tier_name
FROM tiers"""

STRONG_PROFILES = "WITH" + SCORED + """
SELECT id, name, category, state, score, tier FROM tiers WHERE tier IN (3, 4)"""

TIER_HISTOGRAM = "WITH" + SCORED + """,
names AS (SELECT * FROM (VALUES (0, 'bad'), (1, 'below average'), (2, 'average'), (3, 'above average'),
                                (4, 'good')) v(tier, tier_name)),
c AS (SELECT tier, count(*) AS n FROM tiers WHERE tier IS NOT NULL GROUP BY tier)
SELECT names.tier, tier_name, coalesce(n, 0) AS profiles,
       CASE WHEN sum(coalesce(n, 0)) OVER () > 0 THEN coalesce(n, 0) / sum(coalesce(n, 0)) OVER () ELSE 0 END AS share
FROM names LEFT JOIN c ON c.tier = names.tier"""

PROFILE_LEADERBOARD = "WITH" + SCORED + """
SELECT row_number() OVER (ORDER BY score DESC, id) AS rank, id, name, state, category, demand, filled_pct, score
FROM scored WHERE score IS NOT NULL AND NOT isnan(score)"""

SCORE_BY_STATE_CATEGORY = "WITH" + SCORED + """
SELECT state, category, count(*) AS profiles, count(score) AS scored, avg(score) AS mean_score,
       max(score) AS max_score, coalesce(sum((tier IN (3, 4))::INT), 0)::BIGINT AS strong
FROM tiers GROUP BY state, category"""

CATEGORY_MIX_BY_STATE = "WITH" + SCORED + """
SELECT state, category, count(*) AS profiles,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS share_of_state
FROM scored GROUP BY state, category"""

COMPANY_STRENGTH = "WITH" + SCORED + """
SELECT current_company.name AS company, count(*) AS profiles,
       sum(coalesce(tier IN (3, 4), false)::INT)::BIGINT AS strong,
       sum(coalesce(tier IN (3, 4), false)::INT) / count(*) AS strong_share, avg(score) AS mean_score
FROM tiers WHERE current_company.name IS NOT NULL GROUP BY current_company.name"""

ADVISE_BY_SCORE_TIER = "WITH" + SCORED + f""",
adv AS (SELECT id, name, url, tier, {SUGGESTIONS} AS suggestions FROM tiers)
SELECT id, name, url,
       CASE WHEN tier = 4 AND len(suggestions) = 0 THEN 100 ELSE tier END AS score_rank,
       CASE CASE WHEN tier = 4 AND len(suggestions) = 0 THEN 100 ELSE tier END
         WHEN 100 THEN 'Excellent profile: nothing left to improve.'
         WHEN 4 THEN 'Strong profile: a few details would complete it.'
         WHEN 3 THEN 'Good profile: fill the missing sections to reach the top tier.'
         WHEN 2 THEN 'Average profile: several sections need work.'
         WHEN 1 THEN 'Below-average profile: add the missing sections listed below.'
         WHEN 0 THEN 'Weak profile: start with the suggestions below.'
         ELSE 'Unknown' END AS score_message,
       suggestions
FROM adv"""

SUGGESTION_FREQUENCY_BY_TIER = "WITH" + SCORED + f""",
adv AS (SELECT tier, {SUGGESTIONS} AS suggestions FROM tiers WHERE tier IS NOT NULL),
codes AS (SELECT * FROM (VALUES ('no_education'), ('no_company'), ('no_languages'), ('no_posts'),
          ('no_recommendations'), ('no_position'), ('low_followers'), ('no_experience')) v(code)),
grid AS (SELECT t.tier, codes.code FROM range(0, 5) t(tier) CROSS JOIN codes),
per AS (SELECT tier, count(*) AS n FROM adv GROUP BY tier),
hit AS (SELECT a.tier, c.code, count(*) AS k FROM adv a JOIN codes c ON list_contains(a.suggestions, c.code)
        GROUP BY a.tier, c.code)
SELECT g.tier::INT AS tier, g.code, coalesce(h.k, 0) AS profiles,
       CASE WHEN coalesce(p.n, 0) > 0 THEN coalesce(h.k, 0) / p.n ELSE 0 END AS share
FROM grid g LEFT JOIN hit h ON h.tier = g.tier AND h.code = g.code LEFT JOIN per p ON p.tier = g.tier"""

TITLE_VOCABULARY = "WITH" + LATEST + f""",
t AS (SELECT id, {TITLE} AS title FROM latest WHERE {TITLE} IS NOT NULL),
occ AS (SELECT id, unnest({TOKENS.format(t='title')}) AS token FROM t),
tv AS (SELECT DISTINCT term FROM term_vectors WHERE space = 'title')
SELECT token, count(DISTINCT id) AS profiles, count(*) AS occurrences,
       token IN (SELECT term FROM tv) AS has_vector
FROM occ GROUP BY token"""

PAGES = r"""
pages AS (
  SELECT * FROM result_pages QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at) = 1
),
tagged AS (
  SELECT *, regexp_extract(html, '<(?i:div)\b[^>]*?\s(?i:class)\s*=\s*(?:"(?:[^"]*\s)?results-count-pane(?:\s[^"]*)?"'
                                 || '|''(?:[^'']*\s)?results-count-pane(?:\s[^'']*)?'')[^>]*>', 0) AS tag
  FROM pages
),
inner_div AS (
  SELECT *, CASE WHEN html IS NOT NULL AND tag <> ''
                 THEN split_part(substr(html, instr(html, tag) + length(tag)), '</div', 1) END AS content
  FROM tagged
),
counted AS (
  SELECT *, CASE WHEN regexp_matches(content, '<(?i:span)\b[^>]*>')
                 THEN regexp_replace(split_part(regexp_extract(content, '<(?i:span)\b[^>]*>([^<]*)', 1), ' ', 1),
                                     '\+$', '') END AS count_text
  FROM inner_div
),
parsed AS (
  SELECT page_id, state, category, url, http_status, fetched_at, html, count_text,
         CASE WHEN regexp_full_match(replace(count_text, ',', ''), '[0-9]+')
              THEN TRY_CAST(replace(count_text, ',', '') AS BIGINT) END AS job_count,
         (html IS NULL OR http_status <> 200 OR contains(lower(html), 'captcha')) AS blocked
  FROM counted
),
usable AS (SELECT *, CASE WHEN NOT blocked THEN job_count END AS usable_count FROM parsed)"""

GRID = """
grid AS (SELECT r.state, c.category FROM (SELECT DISTINCT state FROM regions) r CROSS JOIN job_categories c)"""

BACKFILL = "WITH" + STORED + "," + PAGES + "," + GRID + """,
kept AS (SELECT state, category, max(job_count) AS stored_count FROM stored WHERE job_count IS NOT NULL
         GROUP BY state, category),
fresh AS (
  SELECT state, category, usable_count AS fresh_count FROM usable WHERE usable_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY state, category ORDER BY fetched_at DESC, page_id DESC) = 1
),
backfill AS (
  SELECT g.state, g.category, k.stored_count, coalesce(k.stored_count, f.fresh_count) AS job_count,
         CASE WHEN k.stored_count IS NOT NULL THEN 'stored' WHEN f.fresh_count IS NOT NULL THEN 'fresh' END AS source
  FROM grid g LEFT JOIN kept k ON k.state = g.state AND k.category = g.category
  LEFT JOIN fresh f ON f.state = g.state AND f.category = g.category
)"""

EXTRACT_RESULT_COUNTS = "WITH" + PAGES + """
SELECT page_id, state, category, fetched_at, count_text, job_count FROM parsed"""

FLAG_BLOCKED_PAGES = "WITH" + PAGES + """
SELECT page_id, state, category, blocked, usable_count AS job_count FROM usable"""

PAGE_FETCH_HEALTH = "WITH" + PAGES + """,
o AS (
  SELECT CAST(fetched_at AS DATE) AS day, (http_status <> 200 OR html IS NULL) AS failed,
         (NOT (http_status <> 200 OR html IS NULL) AND contains(lower(html), 'captcha')) AS blk, job_count
  FROM parsed
)
SELECT day, count(*) AS pages, sum(failed::INT)::BIGINT AS failed, sum(blk::INT)::BIGINT AS blocked,
       sum((NOT failed AND NOT blk AND job_count IS NOT NULL)::INT)::BIGINT AS parsed,
       (count(*) - sum(failed::INT) - sum(blk::INT)
        - sum((NOT failed AND NOT blk AND job_count IS NOT NULL)::INT))::BIGINT AS no_count
FROM o GROUP BY day"""

BACKFILL_DEMAND_COUNTS = BACKFILL + """
SELECT state, category, stored_count, job_count, source FROM backfill"""

BUILD_DEMAND_TABLE = BACKFILL + """
SELECT state, category, job_count FROM backfill"""

WRITE_DEMAND_BY_STATE = BUILD_DEMAND_TABLE

DEMAND_COVERAGE_REPORT = BACKFILL + """,
cov AS (SELECT state, count(*) AS cells, sum((source = 'stored')::INT) AS stored,
               sum((source = 'fresh')::INT) AS fresh, sum((job_count IS NULL)::INT) AS missing
        FROM backfill GROUP BY state),
pg AS (SELECT state, count(*) AS pages, sum(blocked::INT) AS blocked_pages FROM parsed GROUP BY state)
SELECT r.state, coalesce(cells, 0)::BIGINT AS cells, coalesce(stored, 0)::BIGINT AS stored,
       coalesce(fresh, 0)::BIGINT AS fresh, coalesce(missing, 0)::BIGINT AS missing,
       coalesce(pages, 0)::BIGINT AS pages, coalesce(blocked_pages, 0)::BIGINT AS blocked_pages
FROM (SELECT DISTINCT state FROM regions) r LEFT JOIN cov ON cov.state = r.state LEFT JOIN pg ON pg.state = r.state"""

DEMAND_BY_CATEGORY = BACKFILL + """,
top AS (SELECT category, state AS top_state FROM backfill WHERE job_count IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY category ORDER BY job_count DESC, state) = 1)
SELECT b.category, count(job_count) AS states_with_count, sum(job_count)::BIGINT AS total_jobs,
       avg(log2(coalesce(job_count, 0) + 1) + 1) AS mean_log_demand, any_value(t.top_state) AS top_state
FROM backfill b LEFT JOIN top t ON t.category = b.category GROUP BY b.category"""

DEMAND_BACKFILL_ROUNDS = BACKFILL + """,
first_day AS (
  SELECT state, category, CAST(fetched_at AS DATE) AS day, usable_count FROM usable
  WHERE usable_count IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY state, category
                             ORDER BY CAST(fetched_at AS DATE), fetched_at DESC, page_id DESC) = 1
)
SELECT b.state, b.category, coalesce(b.stored_count, d.usable_count) AS job_count,
       CASE WHEN b.stored_count IS NULL THEN d.day END AS filled_day
FROM backfill b LEFT JOIN first_day d ON d.state = b.state AND d.category = b.category"""

INGEST_PROFILES = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS copies
  FROM profiles) WHERE rn = 1"""

PROFILE_DUPLICATES_REPORT = """
WITH d AS (SELECT id, count(*) AS distinct_copies FROM (SELECT DISTINCT * FROM profiles) GROUP BY id)
SELECT p.id, count(*) AS copies, any_value(d.distinct_copies) AS distinct_copies,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       (count(DISTINCT followers) + max((followers IS NULL)::INT)) > 1 AS changed_followers
FROM profiles p JOIN d ON d.id = p.id GROUP BY p.id HAVING count(*) > 1"""


def _quality(col: str, kind: str) -> str:
    if kind == "string":
        empty = f"sum(({col} IS NOT NULL AND length(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')) = 0)::INT)"
    elif kind == "array":
        empty = f"sum(({col} IS NOT NULL AND len({col}) = 0)::INT)"
    else:
        empty = "0"
    return (f"SELECT '{col}' AS column_name, count(*) AS rows, sum(({col} IS NULL)::INT)::BIGINT AS nulls, "
            f"({empty})::BIGINT AS empties FROM latest")


_QUALITY_COLUMNS = [("name", "string"), ("url", "string"), ("city", "string"), ("country_code", "string"),
                    ("about", "string"), ("position", "string"), ("current_company", "struct"),
                    ("experience", "array"), ("education", "array"), ("languages", "array"), ("posts", "array"),
                    ("followers", "number"), ("recommendations_count", "number")]

PROFILE_DATA_QUALITY = "WITH" + LATEST + ",\nq AS (\n" + "\nUNION ALL ".join(
    _quality(c, k) for c, k in _QUALITY_COLUMNS) + """
)
SELECT column_name, rows, nulls, empties, (rows - nulls - empties) / rows AS filled_share FROM q"""

EMBED_TITLES = "WITH" + TITLE_MAP + """,
kn AS (SELECT title, count(*) AS known_tokens FROM known GROUP BY title)
SELECT t.title, len(t.tokens)::INT AS tokens, coalesce(kn.known_tokens, 0)::INT AS known_tokens,
       coalesce(v.vec, list_transform(range(200), lambda x: 0.0)) AS vector
FROM tok t LEFT JOIN title_vec v ON v.title = t.title LEFT JOIN kn ON kn.title = t.title"""

LOW_CONFIDENCE_TITLES = "WITH" + TITLE_MAP + f""",
ranked AS (
  SELECT title, category, similarity,
         row_number() OVER (PARTITION BY title ORDER BY similarity DESC, category) AS r
  FROM sims WHERE similarity IS NOT NULL
),
pairs AS (
  SELECT a.title, a.category AS best_category, b.category AS second_category, a.similarity - b.similarity AS gap
  FROM ranked a JOIN ranked b ON a.title = b.title AND a.r = 1 AND b.r = 2
),
counts AS (SELECT {TITLE} AS title, count(*) AS profiles FROM latest GROUP BY 1)
SELECT p.title, best_category, second_category, gap, profiles
FROM pairs p JOIN counts c ON c.title = p.title WHERE gap <= 0.05"""

UNCLASSIFIED_TITLES = "WITH" + TITLE_MAP + f""",
counts AS (SELECT {TITLE} AS title, count(*) AS profiles FROM latest GROUP BY 1)
SELECT c.title, 'no_known_token' AS reason, c.profiles FROM counts c
WHERE c.title IS NOT NULL AND c.title NOT IN (SELECT title FROM known)
UNION ALL
SELECT NULL AS title, 'no_title' AS reason, profiles FROM counts WHERE title IS NULL"""

EDU_TEXT = r"""CASE WHEN coalesce(len(education), 0) = 0 THEN ''
       ELSE coalesce(regexp_replace(regexp_replace(split_part(education[1].degree, ', ', 1), '^\[', ''),
                                    '\]$', ''), 'null')
            || ' in ' || coalesce(education[1].field, 'null') || ' from ' || coalesce(education[1].title, 'null')
  END"""

ZEROS = "list_transform(range(200), lambda x: 0.0)"


def _mean_vectors(name: str, texts: str, space: str, lower: bool) -> str:
    """CTEs ending in `{name}_vec(txt, vec)`: mean `space` vector of each distinct text."""
    src = "lower(txt)" if lower else "txt"
    return f"""
{name}_tok AS (SELECT txt, {TOKENS.format(t=src)} AS tokens FROM (SELECT DISTINCT txt FROM {texts})),
{name}_tv AS (SELECT DISTINCT term, vector FROM term_vectors WHERE space = '{space}'),
{name}_occ AS (SELECT txt, len(tokens) AS n, unnest(tokens) AS term FROM {name}_tok),
{name}_known AS (SELECT o.txt, o.n, v.vector FROM {name}_occ o JOIN {name}_tv v ON o.term = v.term),
{name}_elem AS (SELECT k.txt, k.n, g.i, sum(k.vector[g.i]) AS s FROM {name}_known k, range(1, 201) g(i)
                GROUP BY k.txt, k.n, g.i),
{name}_sum AS (SELECT txt, list(s / n ORDER BY i) AS vec FROM {name}_elem GROUP BY txt, n),
{name}_vec AS (SELECT t.txt, coalesce(v.vec, {ZEROS}) AS vec FROM {name}_tok t LEFT JOIN {name}_sum v ON v.txt = t.txt)"""


def _cos(a: str, b: str) -> str:
    return f"list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a})) * sqrt(list_dot_product({b}, {b})))"


def _zero(v: str) -> str:
    return f"list_dot_product({v}, {v}) = 0"


FIELD_VECTORS = f"""
fields AS (SELECT id, coalesce({TITLE}, '') AS tkey, {EDU_TEXT} AS ekey, about FROM latest),
tkeys AS (SELECT tkey AS txt FROM fields),
ekeys AS (SELECT ekey AS txt FROM fields),""" + _mean_vectors("t", "tkeys", "title", False) + "," + \
    _mean_vectors("e", "ekeys", "education", True) + """,
pv AS (SELECT f.id, f.about, tv.vec AS t, ev.vec AS e
       FROM fields f JOIN t_vec tv ON tv.txt = f.tkey JOIN e_vec ev ON ev.txt = f.ekey)"""

EMBED_PROFILE_FIELDS = "WITH" + LATEST + "," + FIELD_VECTORS + """
SELECT id, t AS title_vector, e AS education_vector FROM pv"""

MATCH_EXEMPLARS = "WITH" + SCORED + "," + FIELD_VECTORS + f""",
cand AS (SELECT pv.* FROM pv JOIN tiers s ON s.id = pv.id WHERE s.tier IN (3, 4) AND pv.about IS NOT NULL),
pairs AS (
  SELECT p.id, c.id AS exemplar_id, c.about AS exemplar_about,
         CASE WHEN {_zero('p.t')} OR {_zero('p.e')} OR {_zero('c.t')} OR {_zero('c.e')} THEN NULL
              ELSE {_cos('p.t', 'c.t')} + {_cos('p.e', 'c.e')} END AS similarity
  FROM pv p JOIN cand c ON c.id <> p.id
)
SELECT id, exemplar_id, similarity, exemplar_about FROM pairs
QUALIFY row_number() OVER (PARTITION BY id ORDER BY similarity IS NULL, round(similarity, 9) DESC, exemplar_id) = 1"""

BUILD_EXEMPLAR_POOL = "WITH" + SCORED + f"""
SELECT id, {EDU_TEXT} AS education_text, coalesce(title, '') AS title, about FROM tiers WHERE tier IN (3, 4)"""

SCORE_DRIFT_BETWEEN_FETCHES = "WITH" + TITLE_MAP + "," + DEMAND.lstrip() + """,
multi AS (SELECT id FROM profiles GROUP BY id HAVING count(DISTINCT fetched_at) >= 2),
copies AS (
  (SELECT *, 'first' AS which FROM profiles QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1)
  UNION ALL
  (SELECT *, 'last' AS which FROM profiles QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1)
),
src AS (SELECT c.* FROM copies c JOIN multi m ON m.id = c.id),""" + _scoring_ctes("src") + """
SELECT id, max(score) FILTER (WHERE which = 'first') AS first_score,
       max(score) FILTER (WHERE which = 'last') AS last_score,
       max(score) FILTER (WHERE which = 'last') - max(score) FILTER (WHERE which = 'first') AS delta,
       max(tier) FILTER (WHERE which = 'first') <> max(tier) FILTER (WHERE which = 'last') AS tier_changed
FROM tiers GROUP BY id HAVING count(*) = 2"""

APPROX_TOP_TITLES = "WITH" + LATEST + f"""
SELECT {TITLE} AS title, count(*) AS est_count FROM latest WHERE {TITLE} IS NOT NULL
GROUP BY 1 ORDER BY est_count DESC, title LIMIT 100"""

DEMAND_VS_SUPPLY = "WITH" + SCORED + "," + PAGES + "," + GRID + BACKFILL.split(GRID, 1)[1] + """,
supply AS (SELECT state, category, count(*) AS profiles FROM scored GROUP BY state, category)
SELECT b.state, b.category, b.job_count, coalesce(s.profiles, 0) AS profiles,
       CASE WHEN coalesce(s.profiles, 0) > 0 THEN b.job_count / s.profiles END AS jobs_per_profile
FROM backfill b LEFT JOIN supply s ON s.state = b.state AND s.category = b.category"""

FETCHES = """
latest AS (SELECT * FROM profiles QUALIFY row_number() OVER (PARTITION BY id, fetched_at) = 1)"""

PROFILE_RANK_HISTORY = "WITH" + SCORED.replace(LATEST, FETCHES) + """
SELECT l.id, l.fetched_at, t.score, t.tier,
       t.tier - lag(t.tier) OVER (PARTITION BY l.id ORDER BY l.fetched_at) AS tier_change
FROM latest l LEFT JOIN tiers t ON t.id = l.id AND t.fetched_at = l.fetched_at"""

SUGGESTION_GAINS = "WITH" + SCORED + f""",
coded AS (SELECT *, {SUGGESTIONS} AS codes, (seniority + demand) / 2 AS scale FROM scored),
followed AS (
  SELECT id, score, code, list_position(codes, code) AS place,
         CASE code WHEN 'low_followers' THEN ln(20 / scale + 1) * filled_pct / 20
                   WHEN 'no_recommendations' THEN score
                   ELSE ln(followers / scale + 1) * round(({FILLED} + 1) / 13.0 * 100, 2) / 20 END AS score_after
  FROM (SELECT *, unnest(codes) AS code FROM coded)
)
SELECT id, code, score, score_after, score_after - score AS gain,
       CASE WHEN score_after < 5 THEN 0 WHEN score_after < 10 THEN 1 WHEN score_after < 15 THEN 2
            WHEN score_after < 20 THEN 3 WHEN score_after IS NOT NULL THEN 4 END AS tier_after,
       row_number() OVER (PARTITION BY id ORDER BY round(score_after - score, 9) DESC NULLS LAST, place) AS gain_rank
FROM followed"""

EXEMPLAR_POOL_COVERAGE = "WITH" + SCORED + """,
named AS (SELECT category FROM job_categories UNION SELECT 'Miscellaneous'),
counts AS (
  SELECT n.category, count(*) FILTER (WHERE t.tier >= 3 AND t.about IS NOT NULL) AS exemplars,
         count(*) FILTER (WHERE t.tier <= 2) AS to_rewrite
  FROM named n LEFT JOIN tiers t ON t.category = n.category GROUP BY n.category
)
SELECT *, CASE WHEN to_rewrite > 0 THEN exemplars / to_rewrite END AS exemplars_per_rewrite FROM counts"""

DEMAND_TRENDS = "WITH" + PAGES + """,
good AS (SELECT *, CAST(date_trunc('month', fetched_at) AS DATE) AS m FROM usable WHERE usable_count IS NOT NULL),
months AS (
  SELECT state, category, CAST(unnest(generate_series(min(m), (SELECT max(m) FROM good), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM good GROUP BY state, category
),
filled AS (
  SELECT c.state, c.category, c.month, count(*) FILTER (WHERE g.m = c.month) AS pages,
         arg_max(g.usable_count, (g.fetched_at, g.page_id)) AS job_count
  FROM months c JOIN good g ON g.state = c.state AND g.category = c.category AND g.m <= c.month
  GROUP BY c.state, c.category, c.month
)
SELECT *, job_count - lag(job_count) OVER (PARTITION BY state, category ORDER BY month) AS change FROM filled"""

REFERENCE_SQL = {
    "profile_rank_history": PROFILE_RANK_HISTORY,
    "suggestion_gains": SUGGESTION_GAINS,
    "exemplar_pool_coverage": EXEMPLAR_POOL_COVERAGE,
    "demand_trends": DEMAND_TRENDS,
    "current_jobs": CURRENT_JOBS,
    "normalize_titles": NORMALIZE_TITLES,
    "profile_states": PROFILE_STATES,
    "profile_text": PROFILE_TEXT,
    "education_text": EDUCATION_TEXT,
    "profile_count_features": PROFILE_COUNT_FEATURES,
    "profile_completeness": PROFILE_COMPLETENESS,
    "seniority_index": SENIORITY_INDEX,
    "profile_suggestions": PROFILE_SUGGESTIONS,
    "completeness_by_country": COMPLETENESS_BY_COUNTRY,
    "demand_grid": DEMAND_GRID,
    "combine_state_results": COMBINE_STATE_RESULTS,
    "state_category_demand": STATE_CATEGORY_DEMAND,
    "pending_demand_cells": PENDING_DEMAND_CELLS,
    "title_vocabulary": TITLE_VOCABULARY,
    "title_category_similarities": TITLE_CATEGORY_SIMILARITIES,
    "classify_job_titles": CLASSIFY_JOB_TITLES,
    "score_profiles": SCORE_PROFILES,
    "profile_score_tiers": PROFILE_SCORE_TIERS,
    "strong_profiles": STRONG_PROFILES,
    "tier_histogram": TIER_HISTOGRAM,
    "profile_leaderboard": PROFILE_LEADERBOARD,
    "score_by_state_category": SCORE_BY_STATE_CATEGORY,
    "category_mix_by_state": CATEGORY_MIX_BY_STATE,
    "company_strength": COMPANY_STRENGTH,
    "advise_by_score_tier": ADVISE_BY_SCORE_TIER,
    "suggestion_frequency_by_tier": SUGGESTION_FREQUENCY_BY_TIER,
    "extract_result_counts": EXTRACT_RESULT_COUNTS,
    "flag_blocked_pages": FLAG_BLOCKED_PAGES,
    "page_fetch_health": PAGE_FETCH_HEALTH,
    "backfill_demand_counts": BACKFILL_DEMAND_COUNTS,
    "build_demand_table": BUILD_DEMAND_TABLE,
    "write_demand_by_state": WRITE_DEMAND_BY_STATE,
    "demand_coverage_report": DEMAND_COVERAGE_REPORT,
    "demand_by_category": DEMAND_BY_CATEGORY,
    "demand_backfill_rounds": DEMAND_BACKFILL_ROUNDS,
    "ingest_profiles": INGEST_PROFILES,
    "profile_duplicates_report": PROFILE_DUPLICATES_REPORT,
    "profile_data_quality": PROFILE_DATA_QUALITY,
    "embed_titles": EMBED_TITLES,
    "low_confidence_titles": LOW_CONFIDENCE_TITLES,
    "unclassified_titles": UNCLASSIFIED_TITLES,
    "score_drift_between_fetches": SCORE_DRIFT_BETWEEN_FETCHES,
    "approx_top_titles": APPROX_TOP_TITLES,
    "demand_vs_supply": DEMAND_VS_SUPPLY,
}


def all_reference_sql() -> dict[str, str]:
    return dict(REFERENCE_SQL)
