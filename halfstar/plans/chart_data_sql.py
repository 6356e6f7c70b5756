"""DuckDB reference queries for the jobs in :mod:`halfstar.plans.chart_data` with exact results."""

from halfstar.plans.effects_sql import TIME_EFFECTS
from halfstar.plans.inputs_sql import FEATURES_CTES

_STARS = "round_even(rating, 0)::INTEGER"


def _histogram_query(values_query: str, extra_columns: str = "") -> str:
    """Build a histogram query over column ``x`` of ``values_query``, grouped by ``stars``."""
    return f"""
WITH {FEATURES_CTES},
xs AS ({values_query}),
layout AS (
    SELECT min(x) AS low, (max(x) - low) / 29 AS w,
           CASE WHEN w = 0 THEN low ELSE w / 2 + w * floor((low - w / 2) / w) END AS origin
    FROM xs),
binned AS (
    SELECT stars,
           CASE WHEN w = 0 THEN 0 ELSE greatest(ceil((x - origin) / w - 1e-8) - 1, 0) END AS bin,
           count(*) AS n
    FROM xs, layout GROUP BY ALL),
bins AS (
    SELECT DISTINCT bin::INTEGER AS bin, stars, origin + bin * w AS lo, lo + w AS hi
    FROM layout, range(30) t(bin), (SELECT stars FROM binned) WHERE w > 0 OR bin = 0)
SELECT bins.bin, {extra_columns} lo, hi, coalesce(n, 0) AS n
FROM bins LEFT JOIN binned USING (bin, stars)"""


def _bandwidth_ctes(values_query: str) -> str:
    """Build CTEs for the value counts and kernel bandwidth of column ``v`` per group ``g``."""
    return f"""{FEATURES_CTES},
vs AS (SELECT * FROM ({values_query}) WHERE v IS NOT NULL),
counted AS (SELECT g, v, count(*) AS copies FROM vs GROUP BY ALL),
spreads AS (
    SELECT g, count(*) AS n, min(v) AS low, max(v) AS high,
           CASE WHEN low < high THEN stddev_samp(v) ELSE 0 END AS sd,
           (quantile_cont(v, 0.75) - quantile_cont(v, 0.25)) / 1.34 AS robust_sd,
           0.9 * pow(n, -0.2) * coalesce(
               nullif(least(sd, robust_sd), 0), nullif(sd, 0), nullif(abs(low), 0), 1) AS own
    FROM vs GROUP BY g HAVING count(*) > 1)"""


_DENSITY = "sum(copies * exp(-0.5 * pow((x - v) / bandwidth, 2)) / n / bandwidth / sqrt(2 * pi()))"


def _density_share_query(column: str) -> str:
    return f"""
WITH {_bandwidth_ctes(f"SELECT {_STARS} AS g, {column}::DOUBLE AS v FROM features")},
grid AS (
    SELECT g, n, 7 * own AS bandwidth, i::INTEGER AS grid_idx,
           min(low) OVER () + (max(high) OVER () - min(low) OVER ()) * i / 511 AS x
    FROM spreads, range(512) t(i)),
densities AS (
    SELECT g AS stars, grid_idx, x, bandwidth, {_DENSITY} AS density
    FROM grid JOIN counted USING (g) GROUP BY g, grid_idx, x, bandwidth)
SELECT *, density / nullif(sum(density) OVER (PARTITION BY grid_idx), 0) AS share FROM densities"""


MOVIE_POPULARITY_HISTOGRAM = _histogram_query(
    "SELECT 0 AS stars, log10(count(*)) AS x FROM usable GROUP BY movie_id"
)

USER_ACTIVITY_HISTOGRAM = _histogram_query(
    "SELECT 0 AS stars, log10(count(*)) AS x FROM usable GROUP BY user_id"
)

RATING_HISTOGRAM = _histogram_query("SELECT 0 AS stars, rating AS x FROM usable")

RATING_YEAR_HISTOGRAM = _histogram_query(
    f"SELECT {_STARS} AS stars, year_rating::DOUBLE AS x FROM features", "stars,"
)

RATING_DENSITY_BY_MONTH = f"""
WITH {_bandwidth_ctes("SELECT month_rating AS g, rating AS v FROM features")},
layout AS (
    SELECT avg(own) AS bandwidth, min(low) - 3 * bandwidth AS first_x,
           max(high) + 3 * bandwidth AS last_x
    FROM spreads),
grid AS (
    SELECT g, n, bandwidth, i::INTEGER AS grid_idx, first_x + (last_x - first_x) * i / 511 AS x
    FROM spreads, layout, range(512) t(i))
SELECT g AS month_rating, grid_idx, x, bandwidth, {_DENSITY} AS density
FROM grid JOIN counted USING (g) GROUP BY g, grid_idx, x, bandwidth"""

RELEASE_YEAR_DENSITY_SHARE = _density_share_query("year_release")

YEARS_LAPSED_DENSITY_SHARE = _density_share_query("years_lapsed")

# The first row of the inverse weighted moment matrix gives the smoother weight of each y value.
TIME_EFFECT_TRENDS = f"""
WITH points AS MATERIALIZED (
    SELECT effect, key_value::DOUBLE AS spot, effect_value AS y
    FROM ({TIME_EFFECTS}) WHERE key_value IS NOT NULL),
extents AS (
    SELECT effect, count(*) AS n, min(spot) AS low, (max(spot) - low) / 79 AS step
    FROM points GROUP BY effect HAVING count(*) >= 8),
distances AS (
    SELECT effect, i::INTEGER AS grid_idx, low + step * i AS x, spot - x AS d, y,
           row_number() OVER (PARTITION BY effect, i ORDER BY abs(d)) = floor(0.75 * n) AS at_rim
    FROM extents JOIN points USING (effect), range(80) t(i)),
weighted AS (
    SELECT *, d / max(abs(d)) FILTER (at_rim) OVER (PARTITION BY effect, grid_idx) AS u,
           pow(1 - pow(least(abs(u), 1), 3), 3) AS w
    FROM distances),
moments AS (
    SELECT *, sum(w) OVER same AS s0, sum(w * u) OVER same AS s1, sum(w * u ** 2) OVER same AS s2,
           sum(w * u ** 3) OVER same AS s3, sum(w * u ** 4) OVER same AS s4
    FROM weighted WINDOW same AS (PARTITION BY effect, grid_idx)),
coefficients AS (
    SELECT *, s2 * s4 - s3 * s3 AS c0, s2 * s3 - s1 * s4 AS c1, s1 * s3 - s2 * s2 AS c2,
           w * (c0 + c1 * u + c2 * u * u) / (s0 * c0 + s1 * c1 + s2 * c2) AS l
    FROM moments),
fits AS (
    SELECT effect, grid_idx, x, sum(l * y) AS fit, sum(l * l) AS leverage
    FROM coefficients GROUP BY ALL),
placed AS (
    SELECT effect, y, least(floor((spot - low) / step), 78) AS i, (spot - low) / step - i AS t
    FROM points JOIN extents USING (effect)),
scatter AS (
    SELECT p.effect, sqrt(avg(pow(y - (a.fit + t * (b.fit - a.fit)), 2))) AS s
    FROM placed p JOIN fits a ON a.effect = p.effect AND a.grid_idx = i
                  JOIN fits b ON b.effect = p.effect AND b.grid_idx = i + 1
    GROUP BY p.effect)
SELECT effect, grid_idx, x, fit, fit - 1.96 * s * sqrt(leverage) AS lo,
       fit + 1.96 * s * sqrt(leverage) AS hi
FROM fits JOIN scatter USING (effect)"""
