"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.challengers` with exact results."""

from halfstar.plans.effects_sql import movie_and_user_effect_ctes
from halfstar.plans.inputs_sql import HOLDOUT_CTES, RATING_TIMESTAMP, USABLE_CTE, rmse
from halfstar.plans.validation_sql import SHRUNK_MODEL_CTES


def _neighbours_ctes(source: str) -> str:
    return f"""{movie_and_user_effect_ctes(source)},
opinions AS MATERIALIZED (
    SELECT user_id, movie_id, avg(rating - mu - b_i - b_u) AS opinion
    FROM {source} JOIN by_movie USING (movie_id) JOIN by_user USING (user_id) GROUP BY ALL),
norms AS (SELECT movie_id, sqrt(sum(opinion * opinion)) AS norm FROM opinions GROUP BY movie_id),
products AS (
    SELECT a.movie_id, b.movie_id AS neighbour_id, sum(a.opinion * b.opinion) AS product,
           count(*) AS n_common
    FROM opinions a JOIN opinions b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING n_common >= 5),
cosines AS (
    SELECT p.*, product / nullif(a.norm * b.norm, 0) AS similarity
    FROM products p JOIN norms a USING (movie_id) JOIN norms b ON b.movie_id = neighbour_id),
neighbours AS (
    SELECT movie_id,
           row_number() OVER (
               PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id
           )::INTEGER AS place,
           neighbour_id, similarity, n_common
    FROM cosines WHERE round(similarity, 9) > 0 QUALIFY place <= 20)"""


MOVIE_NEIGHBOURS = (
    f"WITH {USABLE_CTE}, {_neighbours_ctes('usable')} SELECT * FROM neighbours"
)

MODEL_NEIGHBOURS = f"""
WITH {HOLDOUT_CTES}, {_neighbours_ctes("train")},
evidence AS (
    SELECT v.user_id, v.movie_id, count(*) AS used,
           sum(similarity * opinion) / (1 + sum(similarity)) AS correction
    FROM (SELECT DISTINCT user_id, movie_id FROM holdout WHERE side = 'validation') v
         JOIN neighbours USING (movie_id)
         JOIN opinions o ON o.user_id = v.user_id AND o.movie_id = neighbour_id
    GROUP BY ALL)
SELECT user_id, movie_id, rating, ts, mu + b_i + b_u AS base, coalesce(used, 0)::INTEGER AS n_used,
       base + coalesce(correction, 0) AS pred
FROM holdout JOIN by_movie USING (movie_id) JOIN by_user USING (user_id)
     LEFT JOIN evidence USING (user_id, movie_id)
WHERE side = 'validation'"""

MODEL_GENRE = f"""
WITH {SHRUNK_MODEL_CTES},
genres AS (
    SELECT DISTINCT movie_id, lower(trim(piece, ' ')) AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE genre <> ''),
effects AS (
    SELECT genre, count(*) AS n_train, sum(rating - base) / (count(*) + 5) AS b_g
    FROM fitted JOIN genres USING (movie_id) WHERE learn GROUP BY genre),
shifts AS (
    SELECT movie_id, avg(b_g) AS shift FROM genres JOIN effects USING (genre) GROUP BY movie_id)
SELECT genre, n_train, b_g, count(*) FILTER (NOT learn) AS n,
       {rmse("base", "NOT learn")} AS rmse_before, {rmse("base + shift", "NOT learn")} AS rmse_after
FROM fitted JOIN genres USING (movie_id) JOIN effects USING (genre) JOIN shifts USING (movie_id)
GROUP BY genre, n_train, b_g"""

MODEL_DAILY_ACTIVITY = f"""
WITH {SHRUNK_MODEL_CTES},
banded AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, {RATING_TIMESTAMP}::DATE) AS that_day,
           1::BIGINT << (length(bin(that_day)) - 1) AS band
    FROM fitted),
adjusted AS (
    SELECT *, coalesce(sum(rating - base) FILTER (learn) OVER same, 0)
                  / (count(*) FILTER (learn) OVER same + 5) AS b_d
    FROM banded WINDOW same AS (PARTITION BY band))
SELECT band, count(*) FILTER (learn) AS n_train, min(b_d) AS b_d, count(*) FILTER (NOT learn) AS n,
       {rmse("base", "NOT learn")} AS rmse_before, {rmse("base + b_d", "NOT learn")} AS rmse_after
FROM adjusted GROUP BY band"""
