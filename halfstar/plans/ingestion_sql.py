"""DuckDB reference query for :mod:`halfstar.plans.ingestion`."""

from halfstar.plans.inputs_sql import PARSED_MOVIES_CTES, PARSED_RATINGS_CTES

INGEST_ARCHIVE = f"""
WITH {PARSED_RATINGS_CTES}, {PARSED_MOVIES_CTES}
SELECT user_id, movie_id, rating, ts, title, genres
FROM parsed_ratings LEFT JOIN edition USING (movie_id)
WHERE status = 'ok'"""
