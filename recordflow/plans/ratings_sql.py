"""DuckDB reference SQL for the rating and catalog jobs, over tables named as inputs.

Each constant restates what one job returns; tests compare the job with it.
"""

from recordflow.plans.sql_parts import CATALOG_CTE, RATINGS_CTE, with_ctes

_R = with_ctes(RATINGS_CTE)
_RC = with_ctes(RATINGS_CTE, CATALOG_CTE)
_C = with_ctes(CATALOG_CTE)

INGEST_RATING_LINES_SQL = _R + "\nSELECT * FROM ratings"

RATING_FEED_QUALITY_REPORT_SQL = _R + """
SELECT source_file, count(*) AS line_count,
  count(*) FILTER (WHERE status = 'valid') AS valid_count,
  count(*) FILTER (WHERE status = 'blank') AS blank_count,
  count(*) FILTER (WHERE status = 'header') AS header_count,
  count(*) FILTER (WHERE status = 'invalid') AS other_invalid_count
FROM rf_checked GROUP BY source_file"""

DISTINCT_RATING_LINES_SQL = "SELECT DISTINCT value FROM rating_feed"

INGEST_MOVIE_CATALOG_SQL = _C + "\nSELECT movie_id, movie_title, release_date FROM catalog"

MEAN_RATING_PER_MOVIE_WITH_TITLE_SQL = _RC + """
, means AS (SELECT movie_id, avg(rating) AS movie_rating FROM ratings GROUP BY movie_id),
titles AS (SELECT movie_id, min(movie_title) AS movie_title FROM catalog GROUP BY movie_id)
SELECT m.movie_id, CASE WHEN t.movie_id IS NULL THEN 'N/A' ELSE t.movie_title END AS movie_title, m.movie_rating
FROM means m LEFT JOIN titles t USING (movie_id)"""

ENRICH_RATINGS_WITH_TITLE_SQL = _RC + """
, titles AS (SELECT movie_id, min(movie_title) AS movie_title FROM catalog GROUP BY movie_id)
SELECT r.movie_id, CASE WHEN t.movie_id IS NULL THEN 'N/A' ELSE t.movie_title END AS movie_title, r.user_id, r.rating
FROM ratings r LEFT JOIN titles t USING (movie_id)"""

MEAN_RATING_PARTIAL_STATES_SQL = _R + """
SELECT movie_id, CAST(sum(rating) AS BIGINT) AS rating_sum, count(*) AS rating_count,
  CAST(sum(rating) AS DOUBLE) / count(*) AS movie_rating
FROM ratings GROUP BY movie_id"""

CATALOG_DUPLICATE_IDS_SQL = _C + """
SELECT movie_id, count(*) AS line_count, count(DISTINCT movie_title) AS title_count
FROM catalog GROUP BY movie_id HAVING count(*) >= 2"""

RATED_MOVIES_MISSING_FROM_CATALOG_SQL = _RC + """
SELECT movie_id, count(*) AS rating_count FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM catalog) GROUP BY movie_id"""

CATALOG_MOVIES_NEVER_RATED_SQL = _RC + """
SELECT DISTINCT movie_id FROM catalog WHERE movie_id NOT IN (SELECT movie_id FROM ratings)"""

RATING_HISTOGRAM_PER_MOVIE_SQL = _R + """
SELECT movie_id, rating, count(*) AS rating_count FROM ratings GROUP BY movie_id, rating"""

MONTHLY_MEAN_RATING_PER_MOVIE_SQL = _R + """
SELECT movie_id, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month,
  count(*) AS rating_count, avg(rating) AS mean_rating
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2"""

DAILY_MOVIE_RATINGS_ROLLING_7DAY_SQL = _R + """
, daily AS (
  SELECT movie_id, CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS daily_count
  FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2
)
SELECT d.movie_id, d.day, d.daily_count,
  (SELECT sum(e.daily_count) FROM daily e WHERE e.movie_id = d.movie_id AND e.day BETWEEN d.day - 6 AND d.day) AS rolling_7day_count
FROM daily d"""

TOP_MOVIES_BY_MEAN_RATING_SQL = _R + """
, stats AS (SELECT movie_id, avg(rating) AS movie_rating, count(*) AS rating_count FROM ratings GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY movie_rating DESC, rating_count DESC, movie_id) AS INTEGER) AS rank,
  movie_id, movie_rating, rating_count
FROM stats WHERE rating_count >= 50
ORDER BY movie_rating DESC, rating_count DESC, movie_id LIMIT 20"""

MOVIE_POPULARITY_RANK_SQL = _R + """
, c AS (SELECT movie_id, count(*) AS rating_count FROM ratings GROUP BY movie_id)
SELECT movie_id, rating_count, CAST(dense_rank() OVER (ORDER BY rating_count DESC) AS INTEGER) AS popularity_rank FROM c"""

USER_RATING_SUMMARY_SQL = _R + """
SELECT user_id, count(*) AS rating_count, avg(rating) AS mean_rating, min(rating) AS min_rating,
  max(rating) AS max_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id"""

LATEST_RATING_PER_USER_MOVIE_SQL = _R + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, arrived_at DESC, rating DESC) AS rn
  FROM ratings
)
SELECT user_id, movie_id, rating, rated_at, arrived_at FROM ranked WHERE rn = 1"""

MEAN_RATING_LATEST_ONLY_SQL = _R + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, arrived_at DESC, rating DESC) AS rn
  FROM ratings
)
SELECT movie_id, count(DISTINCT user_id) AS rater_count, avg(rating) AS movie_rating FROM ranked WHERE rn = 1 GROUP BY movie_id"""

MEAN_RATING_PER_GENRE_SQL = _RC + """
, genre_names AS (
  SELECT * FROM (VALUES (1, 'unknown'), (2, 'action'), (3, 'adventure'), (4, 'animation'), (5, 'children'),
    (6, 'comedy'), (7, 'crime'), (8, 'documentary'), (9, 'drama'), (10, 'fantasy'), (11, 'noir'),
    (12, 'horror'), (13, 'musical'), (14, 'mystery'), (15, 'romance'), (16, 'sci-fi'), (17, 'thriller'),
    (18, 'war'), (19, 'western')) AS g(i, genre)
),
movie_genres AS (
  SELECT DISTINCT c.movie_id, g.genre FROM catalog c JOIN genre_names g ON len(c.a) >= 24 AND c.a[5 + g.i] = '1'
)
SELECT mg.genre, count(*) AS rating_count, avg(r.rating) AS mean_rating
FROM ratings r JOIN movie_genres mg USING (movie_id) GROUP BY mg.genre"""

MEAN_RATING_PER_RELEASE_YEAR_SQL = _RC + """
, rows_ AS (SELECT DISTINCT movie_id, movie_title, release_date FROM catalog),
single AS (SELECT movie_id, any_value(release_date) AS release_date FROM rows_ GROUP BY movie_id HAVING count(*) = 1)
SELECT CAST(year(s.release_date) AS INTEGER) AS release_year, count(DISTINCT r.movie_id) AS movie_count,
  count(*) AS rating_count, avg(r.rating) AS mean_rating
FROM ratings r JOIN single s USING (movie_id) GROUP BY 1"""

CO_RATED_MOVIE_PAIRS_SQL = _R + """
, ur AS (SELECT DISTINCT user_id, movie_id FROM ratings),
n AS (SELECT movie_id, count(*) AS raters FROM ur GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_users
  FROM ur a JOIN ur b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY 1, 2 HAVING count(*) >= 25
)
SELECT p.movie_a, p.movie_b, p.common_users,
  p.common_users / (na.raters + nb.raters - p.common_users) AS jaccard
FROM pairs p JOIN n na ON na.movie_id = p.movie_a JOIN n nb ON nb.movie_id = p.movie_b"""

TITLE_WORD_COUNTS_SQL = _C + """
, words AS (SELECT unnest(regexp_split_to_array(movie_title, '\\s+')) AS word FROM catalog)
SELECT word,
  CAST(length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER) AS word_length,
  count(*) AS occurrences
FROM words WHERE word <> '' GROUP BY word"""

LATE_RATING_REPORT_SQL = _R + """
, t AS (
  SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date,
    CAST(floor((epoch_us(arrived_at) - epoch_us(rated_at)) / 1000000.0) AS BIGINT) AS lateness
  FROM ratings WHERE rated_at IS NOT NULL
)
SELECT arrival_date, count(*) AS timed_count, count(*) FILTER (WHERE lateness > 172800) AS late_count,
  max(lateness) AS max_lateness_seconds
FROM t GROUP BY arrival_date"""

HOURLY_RATING_COUNTS_EVENT_TIME_SQL = _R + """
, kept AS (
  SELECT * FROM ratings WHERE rated_at IS NOT NULL AND epoch_us(rated_at) >= epoch_us(arrived_at) - 172800000000
)
SELECT time_bucket(INTERVAL 1 HOUR, rated_at) AS window_start,
  time_bucket(INTERVAL 1 HOUR, rated_at) + INTERVAL 1 HOUR AS window_end,
  count(*) AS rating_count, avg(rating) AS mean_rating
FROM kept GROUP BY 1, 2"""

USER_ACTIVITY_SESSIONS_SQL = _R + """
, t AS (
  SELECT user_id, movie_id, rated_at,
    epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER (PARTITION BY user_id ORDER BY rated_at) AS gap
  FROM ratings WHERE rated_at IS NOT NULL
),
s AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY rated_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM t
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, count(*) AS rating_count,
  count(DISTINCT movie_id) AS movie_count
FROM s GROUP BY user_id, sid"""

MEAN_RATING_STREAM_RESULT_SQL = _R + """
SELECT movie_id, count(*) AS rating_count, CAST(sum(rating) AS DOUBLE) / count(*) AS movie_rating
FROM ratings GROUP BY movie_id"""

RATING_QUARANTINE_LINES_SQL = _R + """
SELECT value, source_file, arrived_at, status AS reason FROM rf_checked WHERE status <> 'valid'"""

CATALOG_QUARANTINE_LINES_SQL = _C + """
SELECT value, CASE WHEN line = '' THEN 'blank' ELSE 'invalid' END AS reason FROM ml_dated
WHERE NOT (len(a) >= 3 AND movie_id IS NOT NULL AND (date_blank OR release_date IS NOT NULL))"""

MEAN_RATING_PER_GENRE_MONTH_SQL = _RC + """
, genre_names AS (
  SELECT * FROM (VALUES (1, 'unknown'), (2, 'action'), (3, 'adventure'), (4, 'animation'), (5, 'children'),
    (6, 'comedy'), (7, 'crime'), (8, 'documentary'), (9, 'drama'), (10, 'fantasy'), (11, 'noir'),
    (12, 'horror'), (13, 'musical'), (14, 'mystery'), (15, 'romance'), (16, 'sci-fi'), (17, 'thriller'),
    (18, 'war'), (19, 'western')) AS g(i, genre)
),
movie_genres AS (
  SELECT DISTINCT c.movie_id, g.genre FROM catalog c JOIN genre_names g ON len(c.a) >= 24 AND c.a[5 + g.i] = '1'
)
SELECT mg.genre, CAST(date_trunc('month', timezone('UTC', r.rated_at)) AS DATE) AS month,
  count(*) AS rating_count, avg(r.rating) AS mean_rating
FROM ratings r JOIN movie_genres mg USING (movie_id) WHERE r.rated_at IS NOT NULL GROUP BY 1, 2"""

USER_GENRE_AFFINITY_SQL = _RC + """
, genre_names AS (
  SELECT * FROM (VALUES (1, 'unknown'), (2, 'action'), (3, 'adventure'), (4, 'animation'), (5, 'children'),
    (6, 'comedy'), (7, 'crime'), (8, 'documentary'), (9, 'drama'), (10, 'fantasy'), (11, 'noir'),
    (12, 'horror'), (13, 'musical'), (14, 'mystery'), (15, 'romance'), (16, 'sci-fi'), (17, 'thriller'),
    (18, 'war'), (19, 'western')) AS g(i, genre)
),
movie_genres AS (
  SELECT DISTINCT c.movie_id, g.genre FROM catalog c JOIN genre_names g ON len(c.a) >= 24 AND c.a[5 + g.i] = '1'
),
user_means AS (SELECT user_id, avg(rating) AS user_mean FROM ratings GROUP BY user_id),
by_genre AS (
  SELECT r.user_id, mg.genre, count(*) AS rating_count, avg(r.rating) AS mean_rating
  FROM ratings r JOIN movie_genres mg USING (movie_id) GROUP BY 1, 2
)
SELECT b.user_id, b.genre, b.rating_count, b.mean_rating, b.mean_rating - u.user_mean AS affinity
FROM by_genre b JOIN user_means u USING (user_id)"""

MOVIE_RATING_DRIFT_SQL = _R + """
, timed AS (SELECT * FROM ratings WHERE rated_at IS NOT NULL),
t AS (SELECT max(epoch_us(rated_at)) AS latest FROM timed),
stats AS (
  SELECT movie_id, count(*) AS all_count, avg(rating) AS all_mean,
    count(*) FILTER (WHERE epoch_us(rated_at) > (SELECT latest FROM t) - 2592000000000) AS recent_count,
    avg(rating) FILTER (WHERE epoch_us(rated_at) > (SELECT latest FROM t) - 2592000000000) AS recent_mean
  FROM timed GROUP BY movie_id
)
SELECT movie_id, recent_count, recent_mean, all_count, all_mean, recent_mean - all_mean AS drift
FROM stats WHERE recent_count > 0 AND abs(recent_mean - all_mean) > 1.0"""
