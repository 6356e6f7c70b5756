"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.exploration` with exact results."""

from itertools import combinations

from halfstar.plans.inputs_sql import COLUMNS, FEATURES_CTES, USABLE_CTE


def summary(source: str) -> str:
    """Build a query for the summary statistics of each modelling column in ``source``."""
    return "\nUNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS n_missing,
               min({c})::DOUBLE AS min_value, quantile_cont({c}::DOUBLE, 0.25) AS q1,
               quantile_cont({c}::DOUBLE, 0.5) AS median, avg({c}) AS mean,
               quantile_cont({c}::DOUBLE, 0.75) AS q3, max({c})::DOUBLE AS max_value
        FROM {source}"""
        for c in COLUMNS
    )


def correlation_query(source: str) -> str:
    """Build a query for the pairwise correlations of the modelling columns in ``source``."""
    return "\nUNION ALL ".join(
        f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
               CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS corr
        FROM {source} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for b, a in combinations(COLUMNS, 2)
    )


PREVIEW_ROWS = f"""
WITH {FEATURES_CTES}
SELECT row_number() OVER (ORDER BY user_id, movie_id, ts, rating)::INTEGER AS place,
       {", ".join(COLUMNS)}
FROM features QUALIFY place <= 6"""

SUMMARY_STATS = f"WITH {FEATURES_CTES} {summary('features')}"

CORRELATION_MATRIX = f"WITH {FEATURES_CTES} {correlation_query('features')}"

DISTINCT_COUNTS = f"""
WITH {USABLE_CTE}
SELECT count(*) AS n, count(DISTINCT user_id) AS number_of_users,
       count(DISTINCT movie_id) AS number_of_movies,
       count(DISTINCT (user_id, movie_id)) AS number_of_pairs,
       number_of_pairs / nullif(number_of_users * number_of_movies, 0) AS filled_share,
       avg(rating) AS mu
FROM usable"""

MOVIE_RATING_COUNTS = f"""
WITH {USABLE_CTE}
SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS n_users FROM usable GROUP BY movie_id"""

USER_RATING_COUNTS = f"""
WITH {USABLE_CTE}
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies FROM usable GROUP BY user_id"""

RATING_SHARES_BY_TIME = f"WITH {FEATURES_CTES} " + "\nUNION ALL ".join(
    f"""SELECT '{feature}' AS feature, {feature} AS key_value, count(*) AS n,
           avg(rating) AS mean_rating, avg((rating = floor(rating))::INTEGER) AS whole_share,
           avg((round_even(rating, 0) IN (0, 5))::INTEGER) AS extreme_share
    FROM features GROUP BY {feature}""" for feature in COLUMNS[3:]
)
