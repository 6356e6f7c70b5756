"""DuckDB reference queries for the first run of each job in :mod:`halfstar.plans.maintenance`."""

from halfstar.plans.inputs_sql import (
    FEATURES_CTES,
    MESSAGES_CTE,
    PARSED_MOVIES_CTES,
    USABLE_CTE,
    effect_rows,
    featured,
    fitted,
    release_year_expr,
)

_LOG_AND_FEED_CTES = f"""{FEATURES_CTES}, {MESSAGES_CTE},
everything AS (SELECT * FROM features UNION ALL BY NAME {featured("messages")})"""

RATINGS_UPSERT = f"""
WITH {USABLE_CTE}, {MESSAGES_CTE},
kept AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1),
fresh AS (
    SELECT * FROM messages
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY ts DESC, message_id DESC) = 1)
SELECT user_id, movie_id,
       CASE WHEN k.ts IS NULL OR f.ts >= k.ts THEN f.rating ELSE k.rating END AS rating,
       greatest(k.ts, f.ts) AS ts,
       CASE WHEN k.ts IS NULL THEN 'inserted' WHEN f.ts IS NULL THEN 'untouched'
            WHEN f.ts < k.ts THEN 'stale' ELSE 'updated' END AS outcome
FROM kept k FULL JOIN fresh f USING (user_id, movie_id)"""

CATALOGUE_UPSERT = f"""
WITH {USABLE_CTE}, {PARSED_MOVIES_CTES},
merged AS (
    SELECT coalesce(m.movie_id, e.movie_id) AS movie_id, coalesce(e.title, m.title) AS title,
           coalesce(e.genres, m.genres) AS genres,
           CASE WHEN m.movie_id IS NULL THEN 'inserted' WHEN e.movie_id IS NULL THEN 'untouched'
                WHEN e.title = m.title AND e.genres = m.genres THEN 'same'
                ELSE 'updated' END AS outcome,
           {release_year_expr("m.title")} AS old_year, {release_year_expr("coalesce(e.title, m.title)")} AS new_year
    FROM movies m FULL JOIN edition e ON m.movie_id = e.movie_id)
SELECT *, CASE WHEN old_year IS NOT DISTINCT FROM new_year THEN 0
               ELSE (SELECT count(*) FROM usable u WHERE u.movie_id = merged.movie_id)
          END AS n_affected
FROM merged"""

MODELLING_TABLE_APPEND = f"""
WITH {_LOG_AND_FEED_CTES}
SELECT year_rating, month_rating, count(*) - count(message_id) AS n_before,
       count(message_id) AS n_added, count(*) AS n_after, avg(rating) AS mean_rating,
       avg(years_lapsed) AS mean_years_lapsed
FROM everything GROUP BY ALL"""

BIAS_MODEL_REFRESH = f"""
WITH {_LOG_AND_FEED_CTES},
{fitted("SELECT *, true AS learn, 5 AS lam FROM features", "earlier")},
{fitted("SELECT *, true AS learn, 5 AS lam FROM everything", "later")}
SELECT b.effect, b.key_value, coalesce(a.n, 0) AS n_old, b.n AS n_new,
       a.effect_value AS old_value, b.effect_value AS new_value
FROM ({effect_rows("later")}) b LEFT JOIN ({effect_rows("earlier")}) a
     ON a.effect = b.effect AND a.key_value IS NOT DISTINCT FROM b.key_value"""
