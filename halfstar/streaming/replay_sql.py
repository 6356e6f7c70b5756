"""DuckDB batch queries that reproduce the exact results of :mod:`halfstar.streaming.replay`."""

from halfstar.plans.effects_sql import scoring_ctes
from halfstar.plans.inputs_sql import (
    RATING_TIMESTAMP,
    MESSAGES_CTE,
    PARSED_MOVIES_CTES,
    PARSED_RATINGS_CTES,
    USABLE_CTE,
    featured,
    rmse,
)

STREAM_INGEST_LINES = f"""
WITH {PARSED_RATINGS_CTES}, {PARSED_MOVIES_CTES},
accepted AS (SELECT user_id, movie_id, rating, ts FROM parsed_ratings WHERE status = 'ok')
{featured("accepted", "edition")}"""

STREAM_LATEST_RATINGS = f"""
WITH {MESSAGES_CTE}
SELECT user_id, movie_id, rating, ts, message_id,
       count(*) OVER (PARTITION BY user_id, movie_id) AS n_messages
FROM messages
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, message_id DESC) = 1"""

STREAM_DAILY_RATINGS = f"""
WITH {MESSAGES_CTE}
SELECT {RATING_TIMESTAMP}::DATE AS utc_day, count(*) AS n, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating,
       count(*) FILTER (epoch_us(arrived_at) > (ts + 86400) * 1000000) AS n_late
FROM messages GROUP BY ALL"""

STREAM_MOVIE_EFFECTS = f"""
WITH {USABLE_CTE}, {MESSAGES_CTE},
everything AS (
    SELECT *, avg(rating) OVER () AS mu
    FROM (SELECT * FROM usable UNION ALL BY NAME SELECT * FROM messages))
SELECT movie_id, count(*) AS n, count(message_id) AS n_fresh, mu,
       sum(rating - mu) / (count(*) + 5) AS b_i
FROM everything GROUP BY movie_id, mu"""

STREAM_MODEL_ERROR = f"""
WITH {MESSAGES_CTE}, {scoring_ctes("messages")}
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS utc_day, count(*) AS n,
       count(*) FILTER (n_unseen > 0) AS n_unseen, avg(base - rating) AS mean_error,
       {rmse("base")} AS rmse
FROM fitted WHERE NOT learn GROUP BY utc_day"""

STREAM_REQUEST_OUTCOMES = f"""
WITH {MESSAGES_CTE}, {scoring_ctes("score_requests")}
SELECT r.request_id, p.base AS pred, m.message_id, m.rating, m.ts - r.ts AS wait_seconds,
       p.base - m.rating AS pred_error
FROM score_requests r
JOIN (SELECT request_id, base FROM fitted WHERE NOT learn) p ON p.request_id = r.request_id
LEFT JOIN messages m ON m.user_id = r.user_id AND m.movie_id = r.movie_id AND m.ts >= r.ts
QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY m.ts, m.message_id DESC) = 1"""
