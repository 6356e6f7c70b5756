"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.effects` with exact results."""

from halfstar.plans.inputs_sql import (
    FEATURES_CTES,
    USABLE_CTE,
    effect_rows,
    featured,
    fitted,
)


def movie_and_user_effect_ctes(source: str) -> str:
    """Build the ``by_movie`` and ``by_user`` effect CTEs, fitted on ``source`` with penalty 5."""
    return f"""
overall AS (SELECT avg(rating) AS mu FROM {source}),
by_movie AS (
    SELECT movie_id, mu, sum(rating - mu) / (count(*) + 5) AS b_i
    FROM {source}, overall GROUP BY ALL),
by_user AS (
    SELECT user_id, count(*) AS n, sum(rating - mu - b_i) / (count(*) + 5) AS b_u
    FROM {source} JOIN by_movie USING (movie_id) GROUP BY user_id)"""


def scoring_ctes(source: str) -> str:
    """Build CTEs that fit the regularised model on all ratings and score the rows of ``source``."""
    input_query = f"""
    SELECT *, true AS learn, 5 AS lam FROM features
    UNION ALL BY NAME SELECT *, false AS learn, 5 AS lam FROM ({featured(source)})"""
    return f"{FEATURES_CTES}, {fitted(input_query)}"


MOVIE_EFFECTS = f"""
WITH {USABLE_CTE}
SELECT movie_id, count(*) AS n, avg(rating - (SELECT avg(rating) FROM usable)) AS b_i
FROM usable GROUP BY movie_id"""

USER_EFFECTS = f"""
WITH {USABLE_CTE}
SELECT user_id, count(*) AS n, avg(residual) AS b_u
FROM (SELECT user_id, rating - avg(rating) OVER (PARTITION BY movie_id) AS residual FROM usable)
GROUP BY user_id"""

TIME_EFFECTS = f"""
WITH {FEATURES_CTES}, {fitted("SELECT *, true AS learn, 0 AS lam FROM features")}
SELECT effect, key_value::INTEGER AS key_value, n, effect_value
FROM ({effect_rows()}) WHERE effect IN ('b_m', 'b_y', 'b_yr', 'b_yl')"""

SHRUNK_EFFECTS = f"""
WITH {FEATURES_CTES}, {fitted("SELECT *, true AS learn, 5 AS lam FROM features")}
{effect_rows()}"""

BIAS_SCORE_REQUESTS = f"""
WITH {scoring_ctes("score_requests")}
SELECT request_id, base AS pred, n_unseen FROM fitted WHERE NOT learn"""

BEST_WORST_MOVIES = f"""
WITH {USABLE_CTE},
effects AS (
    SELECT lam, movie_id, count(*) AS n,
           sum(rating - (SELECT avg(rating) FROM usable)) / (count(*) + lam) AS b_i
    FROM usable, (VALUES (0), (5)) t(lam) GROUP BY lam, movie_id)
SELECT lam, list_name,
       row_number() OVER (
           PARTITION BY lam, list_name ORDER BY direction * round(b_i, 9), movie_id
       )::INTEGER AS place,
       movie_id, title, n, b_i
FROM effects LEFT JOIN movies USING (movie_id),
     (VALUES ('best', -1), ('worst', 1)) t(list_name, direction)
QUALIFY place <= 10"""

BIAS_RECOMMEND = f"""
WITH {USABLE_CTE}, {movie_and_user_effect_ctes("usable")},
chart AS (
    SELECT *, row_number() OVER (ORDER BY round(b_i, 9) DESC, movie_id) AS overall_place
    FROM by_movie SEMI JOIN movies USING (movie_id)),
candidates AS (SELECT * FROM by_user JOIN chart ON overall_place <= n + 10)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY overall_place)::INTEGER AS place,
       movie_id, mu + b_i + b_u AS pred
FROM candidates ANTI JOIN usable USING (user_id, movie_id)
QUALIFY place <= 10"""
