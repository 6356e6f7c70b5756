"""DuckDB reference query for :mod:`halfstar.plans.training_profile`."""

from halfstar.plans.exploration_sql import correlation_query, summary
from halfstar.plans.inputs_sql import MODELLING_CTES

EXPLORE_TRAINING_SET = f"""
WITH {MODELLING_CTES},
train_rows AS MATERIALIZED (SELECT * FROM modelling WHERE side = 'train')
SELECT 'size' AS section, 'train' AS item, unnest(['rows', 'users', 'movies']) AS statistic,
       unnest([count(*), count(DISTINCT user_id), count(DISTINCT movie_id)])::DOUBLE AS figure
FROM train_rows
UNION ALL
SELECT 'summary', column_name, unnest(['min', 'q1', 'median', 'mean', 'q3', 'max', 'missing']),
       unnest([min_value, q1, median, mean, q3, max_value, n_missing])
FROM ({summary("train_rows")})
UNION ALL
SELECT 'correlation', col_a, col_b, corr FROM ({correlation_query("train_rows")})"""
