"""DuckDB SQL equivalents of the queries in :mod:`halfstar.plans.validation`."""

from halfstar.plans.inputs_sql import (
    EFFECTS,
    RATING_TIMESTAMP,
    MODELLING_CTES,
    TUNING_CTES,
    USABLE_CTE,
    featured,
    fitted,
    rmse,
)

_ERROR_METRICS = f"""count(*) FILTER (NOT learn) AS n,
       count(*) FILTER (NOT learn AND pred IS NULL) AS n_missing,
       {rmse("pred", "NOT learn")} AS rmse_scored,
       CASE WHEN n_missing = 0 THEN rmse_scored END AS rmse"""

_PENALTIES = "(SELECT range::INTEGER AS lam FROM range(11))"


def _fit_on_train_ctes(penalty: object) -> str:
    return fitted(f"SELECT *, side = 'train' AS learn, {penalty} AS lam FROM modelling")


SHRUNK_MODEL_CTES = f"{MODELLING_CTES}, {_fit_on_train_ctes(5)}"

_PARTIAL_SUMS = ", ".join(
    " + ".join(["mu", *list(EFFECTS)[:depth]]) for depth in range(7)
)
_INCREMENTAL_MODEL_CTES = f"""{MODELLING_CTES}, {_fit_on_train_ctes(0)},
ladder AS (
    SELECT step::INTEGER AS step, user_id, rating, learn, [{_PARTIAL_SUMS}][step] AS pred,
           [{_PARTIAL_SUMS}][step - 1] AS previous
    FROM range(1, 8) t(step) LEFT JOIN fitted ON true)"""

_TUNING_ROWS = f"""
    SELECT *, side = 'tune_train' AS learn FROM ({featured("tuning")}), {_PENALTIES}
    WHERE side <> 'discarded'"""
_TUNING_CURVE_CTES = f"""{TUNING_CTES}, {fitted(_TUNING_ROWS, "tuned")},
curve AS (
    SELECT *, row_number() OVER (ORDER BY rmse_scored NULLS LAST, lam) = 1 AS best
    FROM (SELECT lam, {_ERROR_METRICS} FROM {_PENALTIES} LEFT JOIN tuned USING (lam) GROUP BY lam))"""

BIAS_LADDER = f"""
WITH {_INCREMENTAL_MODEL_CTES}
SELECT step, {["mean", *EFFECTS.values()]}[step] AS added, {_ERROR_METRICS},
       {rmse("pred", "learn")} AS train_rmse
FROM ladder GROUP BY step"""

LAMBDA_SWEEP = f"WITH {MODELLING_CTES}, {_TUNING_CURVE_CTES} SELECT * FROM curve"

MODEL_REGULARIZED = f"""
WITH {MODELLING_CTES}, {_TUNING_CURVE_CTES}, {_fit_on_train_ctes("(SELECT lam FROM curve WHERE best)")}
SELECT (SELECT lam FROM curve WHERE best) AS lam, count(*) FILTER (learn) AS n_train,
       min(mu) AS mu, {_ERROR_METRICS}
FROM fitted"""

_FOLD = "('0x' || md5(concat_ws(':', 820, user_id, movie_id, ts))[:8])::BIGINT % 5"
_FOLD_ROWS = f"""
    SELECT *, own_fold <> fold AS learn
    FROM (SELECT *, {_FOLD} AS own_fold FROM modelling WHERE side = 'train'),
         range(5) t(fold), {_PENALTIES}"""

LAMBDA_CROSS_VALIDATION = f"""
WITH {MODELLING_CTES}, {fitted(_FOLD_ROWS, variant="fold, lam")},
by_fold AS (SELECT lam, {rmse("base", "NOT learn")} AS error FROM fitted GROUP BY fold, lam)
SELECT lam, count(error)::INTEGER AS n_folds, avg(error) AS mean_rmse,
       stddev_samp(error) AS sd_rmse,
       row_number() OVER (ORDER BY avg(error) NULLS LAST, lam) = 1 AS best
FROM {_PENALTIES} LEFT JOIN by_fold USING (lam) GROUP BY lam"""

PREDICTION_OUTPUT = f"""
WITH {SHRUNK_MODEL_CTES}
SELECT user_id, movie_id, rating, ts, mu, {", ".join(EFFECTS)}, pred FROM fitted WHERE NOT learn"""

ERROR_BY_SUPPORT = f"""
WITH {SHRUNK_MODEL_CTES}
SELECT pow(10, length(n_b_u::VARCHAR) - 1)::BIGINT AS user_band,
       pow(10, length(n_b_i::VARCHAR) - 1)::BIGINT AS movie_band,
       count(*) AS n, avg(pred - rating) AS mean_error, avg(abs(pred - rating)) AS mae,
       {rmse("pred")} AS rmse, {rmse("mu")} AS rmse_mean
FROM fitted WHERE NOT learn AND pred IS NOT NULL GROUP BY ALL"""

PREDICTION_CALIBRATION = f"""
WITH {SHRUNK_MODEL_CTES}
SELECT floor(4 * pred)::INTEGER AS bin, count(*) AS n, avg(pred) AS mean_pred,
       avg(rating) AS mean_rating, {rmse("pred")} AS rmse,
       {rmse("least(greatest(pred, 0), 5)")} AS rmse_clipped
FROM fitted WHERE NOT learn AND pred IS NOT NULL GROUP BY ALL"""

_EXCLUDED_EFFECTS = f"(SELECT unnest({['none', *EFFECTS.values()]}) AS left_out)"
_ABLATION_ROWS = (
    f"SELECT *, side = 'train' AS learn, 5 AS lam FROM modelling, {_EXCLUDED_EFFECTS}"
)

EFFECT_ABLATION = f"""
WITH {MODELLING_CTES}, {fitted(_ABLATION_ROWS, variant="left_out", left_out="left_out")}
SELECT left_out, count(*) FILTER (NOT learn) AS n, {rmse("base", "NOT learn")} AS rmse
FROM {_EXCLUDED_EFFECTS} LEFT JOIN fitted USING (left_out) GROUP BY left_out"""

LADDER_GAIN_INTERVALS = f"""
WITH {_INCREMENTAL_MODEL_CTES},
gains AS (
    SELECT *, pow(rating - previous, 2) - pow(rating - pred, 2) AS gain,
           gain - avg(gain) OVER (PARTITION BY step) AS deviation
    FROM ladder WHERE NOT learn AND pred IS NOT NULL),
scatter AS (
    SELECT step, sqrt(sum(total * total)) AS spread
    FROM (SELECT step, sum(deviation) AS total FROM gains GROUP BY step, user_id) GROUP BY step)
SELECT step::INTEGER AS step, count(gain) AS n, avg(gain) AS mean_gain,
       min(spread) / count(gain) AS std_error, mean_gain - 1.96 * std_error AS lo,
       mean_gain + 1.96 * std_error AS hi,
       100 * (1 - {rmse("pred")} / nullif({rmse("previous")}, 0)) AS rmse_drop_percent
FROM range(2, 8) t(step) LEFT JOIN gains USING (step) LEFT JOIN scatter USING (step)
GROUP BY step"""

YEARLY_BACKTEST = f"""
WITH {USABLE_CTE},
dated AS (SELECT *, year({RATING_TIMESTAMP})::INTEGER AS own_year FROM usable),
replayed AS (
    SELECT *, own_year < year_rating AS learn,
           avg(rating) FILTER (own_year < year_rating) OVER (PARTITION BY year_rating) AS mu
    FROM dated JOIN (SELECT DISTINCT own_year AS year_rating FROM dated)
         ON own_year <= year_rating),
with_movie AS (
    SELECT *, sum(rating - mu) FILTER (learn) OVER same / (count(*) FILTER (learn) OVER same + 5)
                  AS b_i
    FROM replayed WINDOW same AS (PARTITION BY year_rating, movie_id)),
with_user AS (
    SELECT *, sum(rating - mu - b_i) FILTER (learn) OVER same
                  / (count(*) FILTER (learn) OVER same + 5) AS b_u
    FROM with_movie WINDOW same AS (PARTITION BY year_rating, user_id))
SELECT year_rating, count(*) FILTER (learn) AS n_train, count(*) FILTER (NOT learn) AS n,
       count(*) FILTER (NOT learn AND (b_i IS NULL OR b_u IS NULL)) AS n_cold,
       {rmse("mu", "NOT learn")} AS rmse_mean,
       {rmse("mu + coalesce(b_i, 0)", "NOT learn")} AS rmse_movie,
       {rmse("mu + coalesce(b_i, 0) + coalesce(b_u, 0)", "NOT learn")} AS rmse_user
FROM with_user GROUP BY year_rating HAVING n_train > 0"""

_PRIOR_ROWS_WINDOW = "ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

REPLAY_RATING_LOG = f"""
WITH {USABLE_CTE},
by_movie AS (
    SELECT *, avg(rating) OVER everything AS mu, count(*) OVER movie AS n_movie,
           coalesce((sum(rating) OVER movie - n_movie * mu) / (n_movie + 5), 0) AS b_i
    FROM usable WINDOW everything AS ({_PRIOR_ROWS_WINDOW}), movie AS (PARTITION BY movie_id {_PRIOR_ROWS_WINDOW}))
SELECT user_id, movie_id, rating, ts, n_movie, count(*) OVER rater AS n_user, mu, b_i,
       coalesce(sum(rating - mu - b_i) OVER rater, 0) / (n_user + 5) AS b_u, mu + b_i + b_u AS pred
FROM by_movie WINDOW rater AS (PARTITION BY user_id {_PRIOR_ROWS_WINDOW})"""
