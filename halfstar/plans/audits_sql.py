"""DuckDB reference queries for :mod:`halfstar.plans.audits`."""

from halfstar.plans.inputs_sql import (
    FEATURES_CTES,
    RATING_TIMESTAMP,
    MESSAGES_CTE,
    USABLE_CTE,
    featured,
    release_year_expr,
)

RATING_QUALITY_AUDIT = f"""
WITH joined AS (
    SELECT r.*, m.movie_id IS NOT NULL AS listed, {release_year_expr("title")} AS year_release,
           r.user_id IS NOT NULL AND r.movie_id IS NOT NULL AS paired
    FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id),
counts AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (movie_id IS NULL) AS null_movie,
           count(*) FILTER (rating IS NULL) AS null_rating,
           count(*) FILTER (ts IS NULL) AS null_ts,
           count(*) FILTER (rating < 0 OR rating > 5 OR isnan(rating)) AS off_scale,
           count(*) FILTER (movie_id IS NOT NULL AND NOT listed) AS unknown_movie,
           count(*) FILTER (listed AND year_release IS NULL) AS no_release_year,
           count(*) FILTER (year({RATING_TIMESTAMP}) < year_release) AS before_release,
           count(*) - count(DISTINCT (user_id, movie_id, rating, ts)) AS exact_copy,
           count(*) FILTER (paired) - count(DISTINCT (user_id, movie_id)) FILTER (paired)
               AS repeated_pair
    FROM joined)
SELECT check_name, n_failed, n_rows, n_failed / nullif(n_rows, 0) AS failed_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_rows) INTO NAME check_name VALUE n_failed)"""

RELEASE_YEAR_CONFLICTS = f"""
WITH {FEATURES_CTES}
SELECT movie_id, title, year_release, count(*) AS n, count(*) FILTER (years_lapsed < 0) AS n_early,
       count(DISTINCT user_id) FILTER (years_lapsed < 0) AS n_early_users,
       min(years_lapsed) AS min_years_lapsed
FROM features JOIN movies USING (movie_id) GROUP BY ALL HAVING n_early > 0"""

RATING_NOISE_FLOOR = f"""
WITH {USABLE_CTE},
revised AS (
    SELECT (max(ts) - min(ts) + 86399) // 86400 AS gap,
           last(rating ORDER BY ts, rating) - first(rating ORDER BY ts, rating) AS change
    FROM usable GROUP BY user_id, movie_id HAVING gap > 0 OR change <> 0)
SELECT if(gap > 0, pow(10, length(gap::VARCHAR) - 1), 0)::BIGINT AS days_band, count(*) AS n_pairs,
       count(*) FILTER (change <> 0) AS n_changed, avg(change) FILTER (gap > 0) AS mean_change,
       sqrt(avg(change * change) / 2) AS noise
FROM revised GROUP BY ALL"""

FEED_DRIFT = f"""
WITH {FEATURES_CTES}, {MESSAGES_CTE},
stacked AS (
    SELECT message_id, unnest(['stars', 'release_decade', 'decades_lapsed']) AS feature,
           unnest([round_even(rating, 0), floor(year_release / 10) * 10, floor(years_lapsed / 10)])
               AS v
    FROM (SELECT * FROM features UNION ALL BY NAME {featured("messages")})),
counted AS (
    SELECT feature, v::INTEGER AS key_value, count(*) - count(message_id) AS n_before,
           count(message_id) AS n_after
    FROM stacked GROUP BY ALL),
shared AS (
    SELECT *, n_before / nullif(sum(n_before) OVER (PARTITION BY feature), 0) AS share_before,
           n_after / nullif(sum(n_after) OVER (PARTITION BY feature), 0) AS share_after
    FROM counted)
SELECT *, sum(abs(share_after - share_before)) OVER (PARTITION BY feature) / 2 AS distance
FROM shared"""
