"""DuckDB reference queries for :mod:`halfstar.plans.splits`."""

from halfstar.plans.inputs_sql import (
    COLUMNS,
    HOLDOUT_CTES,
    MESSAGES_CTE,
    MODELLING_CTES,
    TUNING_CTES,
    USABLE_CTE,
)

STRATIFIED_PARTITION = f"WITH {HOLDOUT_CTES} SELECT * FROM tenth_flags"

HOLDOUT_SPLIT = f"WITH {HOLDOUT_CTES} SELECT * FROM holdout"

TUNING_SPLIT = f"WITH {HOLDOUT_CTES}, {TUNING_CTES} SELECT * FROM tuning"

PREPARE_MODELLING_TABLES = (
    f"WITH {MODELLING_CTES} SELECT side, {', '.join(COLUMNS)} FROM modelling"
)

SPLIT_BALANCE = f"""
WITH {HOLDOUT_CTES}, {TUNING_CTES},
sides AS (
    SELECT user_id, movie_id, rating, side FROM holdout WHERE side = 'validation'
    UNION ALL SELECT user_id, movie_id, rating, side FROM tuning)
SELECT side, rating, count(*) AS n, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       count(*) / sum(count(*)) OVER (PARTITION BY side) AS side_share,
       sum(count(*)) OVER (PARTITION BY rating) / sum(count(*)) OVER () AS overall_share
FROM sides GROUP BY side, rating"""

WARM_AND_COLD_ROWS = f"""
WITH {USABLE_CTE}, {MESSAGES_CTE},
checked AS (
    SELECT *, user_id IN (SELECT user_id FROM usable) AS has_user,
           movie_id IN (SELECT movie_id FROM usable) AS has_movie
    FROM messages)
SELECT message_id, user_id, movie_id,
       CASE WHEN has_user AND has_movie THEN 'warm' WHEN has_movie THEN 'cold_user'
            WHEN has_user THEN 'cold_movie' ELSE 'cold_both' END AS status
FROM checked"""
