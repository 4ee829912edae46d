"""DuckDB SQL stating what the named queries return.

Each constant is one ``SELECT`` over views named after the export tables
(``ratings``, ``movie_lines``, ``user_lines``).  They restate the queries'
definitions in plain SQL, by brute force where that is simplest, and tests
compare the Spark results with them.  Shared ``WITH`` clauses below spell out
the clean layer once.
"""

from __future__ import annotations

# Clean ratings: complete, distinct rows and the UTC calendar day of ts.
_CLEAN = """
clean AS (
  SELECT DISTINCT user_id, item_id, rating, ts,
         DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS rating_date
  FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
    AND ts IS NOT NULL AND NOT isnan(rating)
)"""

# Catalogue lines decoded byte by byte as Latin-1, then split at '::'.
_MOVIES = """
mtext AS (
  SELECT line_no,
         array_to_string(list_transform(range(0, octet_length(line)),
           lambda i: chr(CAST('0x' || substr(hex(line), 2 * i + 1, 2) AS INTEGER))), '') AS t
  FROM movie_lines
),
mparts AS (SELECT line_no, t, string_split(t, '::') AS p FROM mtext WHERE t <> ''),
parsed_movies AS (
  SELECT line_no, TRY_CAST(nullif(p[1], '') AS BIGINT) AS item_id,
         nullif(p[2], '') AS title, nullif(p[3], '') AS genres
  FROM mparts
),
movies AS (
  SELECT DISTINCT item_id, title, genres, string_split(genres, '|') AS genres_list
  FROM parsed_movies
  WHERE item_id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL
)"""

_USERS = """
uparts AS (SELECT line_no, line, string_split(line, '::') AS p FROM user_lines WHERE line <> ''),
parsed_users AS (
  SELECT line_no, TRY_CAST(nullif(p[1], '') AS BIGINT) AS user_id, nullif(p[2], '') AS gender,
         TRY_CAST(nullif(p[3], '') AS INTEGER) AS age, TRY_CAST(nullif(p[4], '') AS INTEGER) AS occupation,
         nullif(p[5], '') AS zip_code
  FROM uparts
),
users AS (
  SELECT DISTINCT user_id, gender, age, occupation, zip_code FROM parsed_users
  WHERE user_id IS NOT NULL AND gender IS NOT NULL AND age IS NOT NULL
    AND occupation IS NOT NULL AND zip_code IS NOT NULL
)"""

# Train/test membership: first 8 hex digits of md5('42:user:item') modulo 100.
_SPLIT = """
split AS (
  SELECT *, CAST(concat('0x', substr(md5(concat_ws(':', 42, user_id, item_id)), 1, 8)) AS BIGINT) % 100 < 80
         AS is_train
  FROM clean
)"""

# Users who like both of two items, and their share of those who like either.
_SIMILAR = """
liked AS (SELECT DISTINCT user_id, item_id FROM clean WHERE rating >= 4),
fans AS (SELECT item_id, count(*) AS n FROM liked GROUP BY item_id),
common AS (
  SELECT a.item_id, b.item_id AS similar_item_id, count(*) AS common_users
  FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
alike AS (
  SELECT c.*, common_users / (a.n + b.n - common_users) AS similarity
  FROM common c JOIN fans a ON a.item_id = c.item_id JOIN fans b ON b.item_id = c.similar_item_id
)"""

# Segments by the fixed activity and taste rules.
_SEGMENTS = """
features AS (SELECT user_id, avg(rating) AS avg_rating, count(*) AS rating_count FROM clean GROUP BY user_id),
segments AS (
  SELECT user_id, avg_rating, rating_count,
         CASE WHEN rating_count > m AND avg_rating >= 4.0 THEN 'Loyal Enthusiasts'
              WHEN rating_count > m THEN 'Critical Power-Users' ELSE 'Casual Viewers' END AS cluster_name,
         CAST(CASE WHEN rating_count > m AND avg_rating >= 4.0 THEN 0
              WHEN rating_count > m THEN 1 ELSE 2 END AS INTEGER) AS cluster
  FROM features, (SELECT avg(rating_count) AS m FROM features)
)"""

# Popularity stand-in lists: brute force over every (user, item) pair.
_POPULAR = """
scores AS (SELECT item_id, CAST(count(*) AS DOUBLE) AS score FROM clean GROUP BY item_id),
seen AS (SELECT DISTINCT user_id, item_id FROM clean),
cand AS (
  SELECT u.user_id, s.item_id, s.score
  FROM (SELECT DISTINCT user_id FROM clean) u CROSS JOIN scores s
  WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = u.user_id AND x.item_id = s.item_id)
),
top5 AS (
  SELECT user_id, CAST(rk AS INTEGER) AS rank, item_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rk FROM cand
  ) WHERE rk <= 5
),
gold AS (
  SELECT user_id,
    max(CASE WHEN rank = 1 THEN item_id END) AS item_1, max(CASE WHEN rank = 1 THEN score END) AS score_1,
    max(CASE WHEN rank = 2 THEN item_id END) AS item_2, max(CASE WHEN rank = 2 THEN score END) AS score_2,
    max(CASE WHEN rank = 3 THEN item_id END) AS item_3, max(CASE WHEN rank = 3 THEN score END) AS score_3,
    max(CASE WHEN rank = 4 THEN item_id END) AS item_4, max(CASE WHEN rank = 4 THEN score END) AS score_4,
    max(CASE WHEN rank = 5 THEN item_id END) AS item_5, max(CASE WHEN rank = 5 THEN score END) AS score_5
  FROM top5 GROUP BY user_id
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


CLEAN_RATINGS = _with(_CLEAN) + "SELECT * FROM clean"

CLEAN_MOVIES = _with(_MOVIES) + "SELECT * FROM movies"

CLEAN_USERS = _with(_USERS) + "SELECT * FROM users"

DROP_DUPLICATE_RATINGS = "SELECT DISTINCT user_id, item_id, rating, ts FROM ratings"

DROP_INCOMPLETE_RATINGS = """
SELECT user_id, item_id, rating, ts FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
  AND NOT isnan(rating)"""

CAST_RATINGS = """
SELECT user_id, item_id, rating FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)"""

CAST_CLEANING_AUDIT = """
SELECT (SELECT count(*) FROM ratings) AS original_count,
       (SELECT count(*) FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
          AND rating IS NOT NULL AND NOT isnan(rating)) AS clean_count"""

RATING_CARDINALITY = _with(_CLEAN) + """
SELECT count(DISTINCT user_id) AS distinct_users, count(DISTINCT item_id) AS distinct_items,
       count(*) AS total_ratings FROM clean"""

EXPLODE_GENRES = _with(_MOVIES) + "SELECT item_id, title, unnest(genres_list) AS genre FROM movies"

DAILY_RATING_COUNTS = _with(_CLEAN) + """
SELECT rating_date, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS avg_rating
FROM clean GROUP BY rating_date"""

MONTHLY_RATING_TREND = _with(_CLEAN) + """
SELECT strftime(rating_date, '%Y-%m') AS month, count(*) AS ratings, count(DISTINCT user_id) AS users,
       avg(rating) AS avg_rating
FROM clean GROUP BY month"""

WEEKLY_ACTIVE_USERS = _with(_CLEAN) + """
, active AS (SELECT DISTINCT CAST(date_trunc('week', rating_date) AS DATE) AS week, user_id FROM clean),
first_week AS (SELECT user_id, min(week) AS fw FROM active GROUP BY user_id)
SELECT a.week, count(*) AS users, count(*) FILTER (WHERE a.week = f.fw) AS new_users,
       count(*) FILTER (WHERE a.week <> f.fw) AS returning_users
FROM active a JOIN first_week f ON a.user_id = f.user_id GROUP BY a.week"""

JOIN_RATINGS_MOVIES = _with(_CLEAN, _MOVIES) + """
SELECT c.user_id, c.item_id, c.rating, c.ts, c.rating_date, m.title, m.genres, m.genres_list
FROM clean c JOIN movies m ON c.item_id = m.item_id"""

# Half-up rounding of the mean of whole stars, exact in integers.
TITLE_STATS = _with(_CLEAN, _MOVIES) + """
SELECT m.title, count(*) AS total_ratings,
       floor((200 * sum(c.rating) + count(*)) / (2 * count(*))) / 100 AS avg_rating
FROM clean c JOIN movies m ON c.item_id = m.item_id
GROUP BY m.title HAVING count(*) > 100"""

TOP_TITLES = TITLE_STATS + "\nORDER BY total_ratings DESC, title LIMIT 10"

GENRE_COUNTS = _with(_MOVIES) + """
SELECT genre, count(*) AS count FROM (SELECT unnest(genres_list) AS genre FROM movies)
GROUP BY genre ORDER BY count DESC, genre"""

ITEM_RATING_STATS = _with(_CLEAN, _MOVIES) + """
SELECT item_id, count(*) AS total_ratings, count(DISTINCT user_id) AS distinct_users, avg(rating) AS avg_rating
FROM clean WHERE item_id IN (SELECT item_id FROM movies) GROUP BY item_id"""

GENRE_RATING_STATS = _with(_CLEAN, _MOVIES) + """
SELECT genre, count(*) AS total_ratings, count(DISTINCT user_id) AS distinct_users, avg(rating) AS avg_rating
FROM (SELECT c.user_id, c.rating, unnest(m.genres_list) AS genre FROM clean c JOIN movies m ON c.item_id = m.item_id)
GROUP BY genre"""

GENRE_AFFINITY = _with(_CLEAN, _MOVIES) + """
, rated AS (
  SELECT c.user_id, c.item_id FROM clean c WHERE c.item_id IN (SELECT item_id FROM movies)
),
totals AS (SELECT user_id, count(*) AS total FROM rated GROUP BY user_id),
per_genre AS (
  SELECT r.user_id, g.genre, count(*) AS ratings
  FROM rated r JOIN (SELECT DISTINCT item_id, unnest(genres_list) AS genre FROM movies) g ON r.item_id = g.item_id
  GROUP BY r.user_id, g.genre
)
SELECT p.user_id, p.genre, p.ratings, p.ratings / t.total AS share FROM per_genre p JOIN totals t ON p.user_id = t.user_id"""

RATING_DISTRIBUTION = _with(_CLEAN) + """
SELECT rating, count(*) AS ratings, count(*) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY rating"""

PREVIEW_CLEAN_RATINGS = _with(_CLEAN) + "SELECT * FROM clean ORDER BY user_id, item_id, ts, rating LIMIT 5"

PARSE_MOVIE_LINES = _with(_MOVIES) + "SELECT line_no, item_id, title, genres FROM parsed_movies"

PARSE_MOVIE_LINES_AS_TEXT = _with(_MOVIES) + """
SELECT line_no, nullif(p[1], '') AS item_id, nullif(p[2], '') AS title, nullif(p[3], '') AS genres FROM mparts"""

PARSE_USER_LINES = _with(_USERS) + "SELECT * FROM parsed_users"

QUARANTINE_INVALID_RATINGS = _with(_MOVIES) + """
SELECT user_id, item_id, rating, ts, reason FROM (
  SELECT r.*, CASE
    WHEN user_id IS NULL OR item_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'null_field'
    WHEN isnan(rating) THEN 'nan_rating'
    WHEN rating NOT IN (1, 2, 3, 4, 5) THEN 'rating_out_of_range'
    WHEN item_id NOT IN (SELECT item_id FROM parsed_movies WHERE item_id IS NOT NULL) THEN 'unknown_item'
  END AS reason
  FROM ratings r
) WHERE reason IS NOT NULL"""

QUARANTINE_MALFORMED_LINES = _with(_MOVIES) + """
SELECT source, line_no, reason, line FROM (
  SELECT 'movie_lines' AS source, line_no, t AS line, string_split(t, '::') AS p, 3 AS want FROM mtext
  UNION ALL
  SELECT 'user_lines', line_no, line, string_split(line, '::'), 5 FROM user_lines
), LATERAL (SELECT CASE
    WHEN line = '' THEN 'blank'
    WHEN len(p) < want THEN 'too_few_fields'
    WHEN len(p) > want THEN 'too_many_fields'
    WHEN TRY_CAST(p[1] AS BIGINT) IS NULL THEN 'bad_id'
  END AS reason)
WHERE reason IS NOT NULL"""

TABLE_SHAPES = _with(_MOVIES, _USERS) + """
SELECT 'ratings' AS table_name, count(*) AS row_count, 4 AS column_count FROM ratings
UNION ALL SELECT 'movies', count(*), 3 FROM parsed_movies
UNION ALL SELECT 'users', count(*), 5 FROM parsed_users"""

COLUMN_NULL_REPORT = _with(_MOVIES, _USERS) + """
SELECT 'ratings' AS table_name, 'user_id' AS column_name, 'bigint' AS data_type, true AS nullable,
       count(*) FILTER (WHERE user_id IS NULL) AS null_count FROM ratings
UNION ALL SELECT 'ratings', 'item_id', 'bigint', true, count(*) FILTER (WHERE item_id IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'rating', 'double', true, count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'ratings', 'ts', 'bigint', true, count(*) FILTER (WHERE ts IS NULL) FROM ratings
UNION ALL SELECT 'movies', 'item_id', 'bigint', true, count(*) FILTER (WHERE item_id IS NULL) FROM parsed_movies
UNION ALL SELECT 'movies', 'title', 'string', true, count(*) FILTER (WHERE title IS NULL) FROM parsed_movies
UNION ALL SELECT 'movies', 'genres', 'string', true, count(*) FILTER (WHERE genres IS NULL) FROM parsed_movies
UNION ALL SELECT 'users', 'user_id', 'bigint', true, count(*) FILTER (WHERE user_id IS NULL) FROM parsed_users
UNION ALL SELECT 'users', 'gender', 'string', true, count(*) FILTER (WHERE gender IS NULL) FROM parsed_users
UNION ALL SELECT 'users', 'age', 'int', true, count(*) FILTER (WHERE age IS NULL) FROM parsed_users
UNION ALL SELECT 'users', 'occupation', 'int', true, count(*) FILTER (WHERE occupation IS NULL) FROM parsed_users
UNION ALL SELECT 'users', 'zip_code', 'string', true, count(*) FILTER (WHERE zip_code IS NULL) FROM parsed_users"""


def _describe_numeric(column: str, source: str, is_double: bool = False) -> str:
    text = f"CAST({column} AS VARCHAR)"
    if is_double:
        text = f"CASE WHEN isnan({column}) THEN 'NaN' ELSE {text} END"
    lo = text.replace(column, f"min({column})")
    hi = text.replace(column, f"max({column})")
    return (
        f"SELECT '{column}' AS column_name, count({column}) AS count, avg(CAST({column} AS DOUBLE)) AS mean, "
        f"stddev_samp(CAST({column} AS DOUBLE)) AS stddev, {lo} AS min, {hi} AS max FROM {source}"
    )


def _describe_text(column: str, source: str) -> str:
    num = (
        f"CASE WHEN regexp_matches({column}, '^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
        f"THEN TRY_CAST(trim({column}) AS DOUBLE) END"
    )
    return (
        f"SELECT '{column}' AS column_name, count({column}) AS count, avg({num}) AS mean, "
        f"stddev_samp({num}) AS stddev, min({column}) AS min, max({column}) AS max FROM {source}"
    )


DESCRIBE_RATINGS = "\nUNION ALL\n".join(
    [
        _describe_numeric("user_id", "ratings"),
        _describe_numeric("item_id", "ratings"),
        _describe_numeric("rating", "ratings", is_double=True),
        _describe_numeric("ts", "ratings"),
    ]
)

DESCRIBE_USERS = _with(_USERS) + "\nUNION ALL\n".join(
    [
        _describe_numeric("user_id", "parsed_users"),
        _describe_text("gender", "parsed_users"),
        _describe_numeric("age", "parsed_users"),
        _describe_numeric("occupation", "parsed_users"),
        _describe_text("zip_code", "parsed_users"),
    ]
)

DESCRIBE_MOVIES = _with(_MOVIES) + "\nUNION ALL\n".join(
    [
        _describe_numeric("item_id", "parsed_movies"),
        _describe_text("title", "parsed_movies"),
        _describe_text("genres", "parsed_movies"),
    ]
)

ENCODE_IDS = _with(_CLEAN) + """
SELECT 'user' AS kind, user_id AS id, dense_rank() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM clean)
UNION ALL
SELECT 'item', item_id, dense_rank() OVER (ORDER BY item_id) - 1 FROM (SELECT DISTINCT item_id FROM clean)"""

INTERACTION_MATRIX = _with(_CLEAN) + """
SELECT user_id, item_id,
       dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY item_id) - 1 AS item_idx,
       value
FROM (SELECT user_id, item_id, sum(rating) AS value FROM clean GROUP BY user_id, item_id)"""

USER_FEATURES = _with(_CLEAN) + "SELECT user_id, avg(rating) AS avg_rating, count(*) AS rating_count FROM clean GROUP BY user_id"

MEAN_ACTIVITY = _with(_CLEAN) + """
SELECT avg(n) AS mean_activity FROM (SELECT count(*) AS n FROM clean GROUP BY user_id)"""

SEGMENT_USERS = _with(_CLEAN, _SEGMENTS) + "SELECT * FROM segments"

SEGMENT_SUMMARY = _with(_CLEAN, _SEGMENTS) + """
SELECT cluster, cluster_name, count(*) AS users_count, avg(avg_rating) AS cluster_avg_rating,
       avg(rating_count) AS cluster_avg_rating_count
FROM segments GROUP BY cluster, cluster_name ORDER BY cluster"""

SEGMENT_DEMOGRAPHICS = _with(_CLEAN, _SEGMENTS, _USERS) + """
SELECT s.cluster, u.gender, u.age, count(*) AS users
FROM segments s JOIN users u ON s.user_id = u.user_id GROUP BY s.cluster, u.gender, u.age"""

SEGMENT_DRIFT = _with(_CLEAN) + """
SELECT month, cluster, cluster_name, count(*) AS users FROM (
  SELECT month,
         CAST(CASE WHEN rating_count > m AND avg_rating >= 4.0 THEN 0 WHEN rating_count > m THEN 1 ELSE 2 END AS INTEGER)
           AS cluster,
         CASE WHEN rating_count > m AND avg_rating >= 4.0 THEN 'Loyal Enthusiasts'
              WHEN rating_count > m THEN 'Critical Power-Users' ELSE 'Casual Viewers' END AS cluster_name
  FROM (
    SELECT *, avg(rating_count) OVER (PARTITION BY month) AS m FROM (
      SELECT strftime(rating_date, '%Y-%m') AS month, user_id, avg(rating) AS avg_rating, count(*) AS rating_count
      FROM clean GROUP BY month, user_id
    )
  )
) GROUP BY month, cluster, cluster_name"""

SPLIT_RATINGS = _with(_CLEAN, _SPLIT) + "SELECT * FROM split"

GLOBAL_MEAN_BASELINE = _with(_CLEAN, _SPLIT) + """
SELECT user_id, item_id, rating, ts, (SELECT avg(rating) FROM split WHERE is_train) AS prediction
FROM split WHERE NOT is_train"""

BASELINE_RMSE = _with(_CLEAN, _SPLIT) + """
SELECT 'global_mean' AS model,
       count(*) FILTER (WHERE is_train) AS train_rows,
       count(*) FILTER (WHERE NOT is_train) AS test_rows,
       avg(rating) FILTER (WHERE is_train) AS train_mean,
       sqrt(avg(power(rating - (SELECT avg(rating) FROM split WHERE is_train), 2)) FILTER (WHERE NOT is_train)) AS rmse
FROM split"""

COLD_START_REPORT = _with(_CLEAN, _SPLIT) + """
SELECT 'user' AS kind, count(DISTINCT user_id) AS ids, count(*) AS test_rows
FROM split WHERE NOT is_train AND user_id NOT IN (SELECT user_id FROM split WHERE is_train)
UNION ALL
SELECT 'item', count(DISTINCT item_id), count(*)
FROM split WHERE NOT is_train AND item_id NOT IN (SELECT item_id FROM split WHERE is_train)"""

POPULAR_UNSEEN_TOP5 = _with(_CLEAN, _POPULAR) + "SELECT * FROM top5"

POPULAR_UNSEEN_WIDE = _with(_CLEAN, _POPULAR) + "SELECT * FROM gold"

SIMILAR_ITEMS = _with(_CLEAN, _SIMILAR) + """
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id) AS INTEGER) AS rank,
       similar_item_id, common_users, similarity
FROM alike QUALIFY rank <= 5"""

EXPLAIN_PICKS = _with(_CLEAN, _POPULAR, _SIMILAR) + """
SELECT t.user_id, t.rank, t.item_id, s.similar_item_id AS because_item_id, s.common_users, s.similarity
FROM top5 t LEFT JOIN (
  SELECT l.user_id, s.item_id, s.similar_item_id, s.common_users, s.similarity
  FROM alike s JOIN liked l ON l.item_id = s.similar_item_id
) AS s ON s.user_id = t.user_id AND s.item_id = t.item_id
QUALIFY row_number() OVER (PARTITION BY t.user_id, t.rank ORDER BY s.similarity DESC NULLS LAST, s.similar_item_id) = 1"""

RATING_SESSIONS = _with(_CLEAN) + """, visits AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800) OVER (PARTITION BY user_id ORDER BY ts, item_id, rating ROWS UNBOUNDED PRECEDING) AS visit
  FROM (SELECT user_id, item_id, rating, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, item_id, rating) AS gap FROM clean)
)
SELECT user_id, min(ts) AS started_ts, max(ts) AS ended_ts, count(*) AS rating_count, count(DISTINCT item_id) AS item_count
FROM visits GROUP BY user_id, visit"""

NEXT_MOVIE_TRANSITIONS = _with(_CLEAN) + """, history AS (SELECT user_id, item_id, min(ts) AS ts FROM clean GROUP BY ALL),
steps AS (SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY ts, item_id) AS next_item_id FROM history)
SELECT item_id, next_item_id, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
FROM steps WHERE next_item_id IS NOT NULL GROUP BY item_id, next_item_id"""

# Users that occur in the ratings but in no parsed profile line.
ERASE_CLOSED_ACCOUNTS = _with(_CLEAN, _POPULAR, _USERS) + """, closed AS (
  SELECT DISTINCT user_id FROM ratings WHERE user_id NOT IN (SELECT user_id FROM parsed_users WHERE user_id IS NOT NULL)
), stored AS (
  SELECT 'raw_ratings' AS table_name, user_id FROM ratings
  UNION ALL SELECT 'clean_ratings', user_id FROM clean
  UNION ALL SELECT 'gold_recommendations', user_id FROM gold
)
SELECT table_name, count(*) AS rows_before, count(c.user_id) AS rows_removed, count(*) - count(c.user_id) AS rows_left
FROM stored s LEFT JOIN closed c USING (user_id) GROUP BY table_name"""

USER_RECOMMENDATION = _with(_CLEAN, _POPULAR, _MOVIES) + """
SELECT g.user_id, m.title AS top_recommendation, m.genres, g.score_1 AS match_score
FROM gold g JOIN movies m ON g.item_1 = m.item_id WHERE g.user_id = 1"""

USER_TOP_N = _with(_CLEAN, _POPULAR, _MOVIES) + """
SELECT t.user_id, t.rank, t.item_id, m.title, t.score
FROM top5 t JOIN movies m ON t.item_id = m.item_id WHERE t.user_id = 1"""

USER_HISTORY_LOOKUP = _with(_CLEAN, _MOVIES) + """
SELECT c.user_id, c.item_id, m.title, c.rating, c.ts, c.rating_date
FROM clean c JOIN movies m ON c.item_id = m.item_id WHERE c.user_id = 1
ORDER BY c.ts DESC, c.item_id, m.title, c.rating"""

AVAILABLE_USERS = _with(_CLEAN, _POPULAR) + "SELECT DISTINCT user_id FROM gold ORDER BY user_id LIMIT 5"

MOST_RECOMMENDED = _with(_CLEAN, _POPULAR, _MOVIES) + """
SELECT m.title, c.times_recommended
FROM (SELECT item_1, count(*) AS times_recommended FROM gold WHERE item_1 IS NOT NULL GROUP BY item_1) c
JOIN movies m ON c.item_1 = m.item_id
ORDER BY c.times_recommended DESC, c.item_1, m.title LIMIT 10"""

RECOMMENDATION_COVERAGE = _with(_CLEAN, _POPULAR, _MOVIES) + """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS recommended_items,
       count(DISTINCT item_id) FILTER (WHERE rank = 1) AS first_pick_items,
       (SELECT count(DISTINCT item_id) FROM movies) AS catalogue_items,
       count(DISTINCT item_id) / (SELECT count(DISTINCT item_id) FROM movies) AS coverage
FROM top5"""

SYSTEM_SUMMARY = _with(_CLEAN, _POPULAR, _SPLIT) + """
SELECT (SELECT count(DISTINCT user_id) FROM gold) AS users_served, 'global_mean' AS model,
       (SELECT sqrt(avg(power(rating - (SELECT avg(rating) FROM split WHERE is_train), 2)))
        FROM split WHERE NOT is_train) AS rmse"""

ORPHAN_RATINGS_REPORT = _with(_CLEAN, _MOVIES, _USERS) + """
SELECT 'unknown_user' AS kind, count(*) AS rows, count(DISTINCT user_id) AS distinct_ids
FROM clean WHERE user_id NOT IN (SELECT user_id FROM users)
UNION ALL
SELECT 'unknown_item', count(*), count(DISTINCT item_id) FROM clean WHERE item_id NOT IN (SELECT item_id FROM movies)"""

DUPLICATE_RATINGS_REPORT = """
WITH d AS (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings),
pairs AS (
  SELECT user_id, item_id, count(*) AS n,
         count(DISTINCT rating) FILTER (WHERE NOT isnan(rating)) AS stars
  FROM d WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id
)
SELECT (SELECT count(*) FROM ratings) AS total_rows,
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM d) AS exact_repeat_rows,
       (SELECT count(*) FROM pairs WHERE n >= 2) AS pairs_rated_again,
       (SELECT count(*) FROM pairs WHERE n >= 2 AND stars >= 2) AS pairs_conflicting"""

INGEST_RAW = _with(_MOVIES, _USERS) + """
SELECT 'raw_ratings' AS table_name, count(*) AS row_count FROM ratings
UNION ALL SELECT 'raw_movies', count(*) FROM parsed_movies
UNION ALL SELECT 'raw_users', count(*) FROM parsed_users"""

BUILD_CLEAN = _with(_CLEAN, _MOVIES, _USERS) + """
SELECT 'clean_ratings' AS table_name, (SELECT count(*) FROM ratings) AS rows_before,
       (SELECT count(*) FROM clean) AS rows_after
UNION ALL SELECT 'clean_movies', (SELECT count(*) FROM parsed_movies), (SELECT count(*) FROM movies)
UNION ALL SELECT 'clean_users', (SELECT count(*) FROM parsed_users), (SELECT count(*) FROM users)"""

# Gold holds one row per user with at least one unrated item among all rated items.
REFRESH_ALL = _with(_CLEAN, _MOVIES, _USERS) + """
SELECT 'raw_ratings' AS table_name, (SELECT count(*) FROM ratings) AS row_count
UNION ALL SELECT 'raw_movies', (SELECT count(*) FROM parsed_movies)
UNION ALL SELECT 'raw_users', (SELECT count(*) FROM parsed_users)
UNION ALL SELECT 'clean_ratings', (SELECT count(*) FROM clean)
UNION ALL SELECT 'clean_movies', (SELECT count(*) FROM movies)
UNION ALL SELECT 'clean_users', (SELECT count(*) FROM users)
UNION ALL SELECT 'gold_recommendations', (
  SELECT count(*) FROM (SELECT user_id, count(DISTINCT item_id) AS seen FROM clean GROUP BY user_id)
  WHERE seen < (SELECT count(DISTINCT item_id) FROM clean))
UNION ALL SELECT 'model_metrics', 1"""

STREAM_CLEAN_RATINGS = CLEAN_RATINGS

STREAM_ITEM_RATING_COUNTS = _with(_CLEAN) + """
SELECT item_id, count(*) AS total_ratings, avg(rating) AS avg_rating, max(ts) AS last_ts FROM clean GROUP BY item_id"""

STREAM_USER_FEATURES = USER_FEATURES

READ_GOLD_WITH_FALLBACK = POPULAR_UNSEEN_WIDE

QUERY_SQL = {
    "clean_ratings": CLEAN_RATINGS,
    "clean_movies": CLEAN_MOVIES,
    "clean_users": CLEAN_USERS,
    "drop_duplicate_ratings": DROP_DUPLICATE_RATINGS,
    "drop_incomplete_ratings": DROP_INCOMPLETE_RATINGS,
    "cast_ratings": CAST_RATINGS,
    "cast_cleaning_audit": CAST_CLEANING_AUDIT,
    "rating_cardinality": RATING_CARDINALITY,
    "explode_genres": EXPLODE_GENRES,
    "parse_movie_lines": PARSE_MOVIE_LINES,
    "parse_movie_lines_as_text": PARSE_MOVIE_LINES_AS_TEXT,
    "parse_user_lines": PARSE_USER_LINES,
    "quarantine_invalid_ratings": QUARANTINE_INVALID_RATINGS,
    "quarantine_malformed_lines": QUARANTINE_MALFORMED_LINES,
    "table_shapes": TABLE_SHAPES,
    "column_null_report": COLUMN_NULL_REPORT,
    "describe_ratings": DESCRIBE_RATINGS,
    "describe_users": DESCRIBE_USERS,
    "describe_movies": DESCRIBE_MOVIES,
    "encode_ids": ENCODE_IDS,
    "interaction_matrix": INTERACTION_MATRIX,
    "user_features": USER_FEATURES,
    "mean_activity": MEAN_ACTIVITY,
    "segment_users": SEGMENT_USERS,
    "segment_summary": SEGMENT_SUMMARY,
    "segment_demographics": SEGMENT_DEMOGRAPHICS,
    "segment_drift": SEGMENT_DRIFT,
    "popular_unseen_top5": POPULAR_UNSEEN_TOP5,
    "popular_unseen_wide": POPULAR_UNSEEN_WIDE,
    "user_recommendation": USER_RECOMMENDATION,
    "user_top_n": USER_TOP_N,
    "user_history_lookup": USER_HISTORY_LOOKUP,
    "available_users": AVAILABLE_USERS,
    "most_recommended": MOST_RECOMMENDED,
    "recommendation_coverage": RECOMMENDATION_COVERAGE,
    "erase_closed_accounts": ERASE_CLOSED_ACCOUNTS,
    "rating_sessions": RATING_SESSIONS,
    "next_movie_transitions": NEXT_MOVIE_TRANSITIONS,
    "orphan_ratings_report": ORPHAN_RATINGS_REPORT,
    "duplicate_ratings_report": DUPLICATE_RATINGS_REPORT,
    "ingest_raw": INGEST_RAW,
    "build_clean": BUILD_CLEAN,
    "refresh_all": REFRESH_ALL,
    "stream_clean_ratings": STREAM_CLEAN_RATINGS,
    "stream_item_rating_counts": STREAM_ITEM_RATING_COUNTS,
    "stream_user_features": STREAM_USER_FEATURES,
    "read_gold_with_fallback": READ_GOLD_WITH_FALLBACK,
}
