"""DuckDB reference queries for :mod:`halfstar.plans.preparation`."""

from halfstar.plans.inputs_sql import (
    FEATURES_CTES,
    PARSED_MOVIES_CTES,
    PARSED_RATINGS_CTES,
    USABLE_CTE,
)

READ_RATINGS = f"WITH {PARSED_RATINGS_CTES} SELECT * FROM parsed_ratings"

READ_MOVIES = f"WITH {PARSED_MOVIES_CTES} SELECT * FROM parsed_movies"

ENRICH_RATINGS = """
SELECT user_id, r.movie_id, rating, ts, title, genres
FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id"""

TIME_FEATURES = f"WITH {FEATURES_CTES} SELECT * FROM features"

INTERACTION_TRIPLETS = f"""
WITH {USABLE_CTE}
SELECT (dense_rank() OVER (ORDER BY user_id) - 1)::INTEGER AS user_index,
       (dense_rank() OVER (ORDER BY movie_id) - 1)::INTEGER AS movie_index,
       rating, user_id, movie_id
FROM usable"""
