"""Common table expressions (CTEs) shared by the other ``*_sql`` modules."""

IS_USABLE = "user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0 AND 5"
RATING_TIMESTAMP = "make_timestamp(ts * 1000000)"

COLUMNS = (
    "user_id",
    "movie_id",
    "rating",
    "month_rating",
    "year_release",
    "year_rating",
    "years_lapsed",
)
EFFECTS = {
    "b_i": "movie_id",
    "b_u": "user_id",
    "b_m": "month_rating",
    "b_y": "year_release",
    "b_yr": "year_rating",
    "b_yl": "years_lapsed",
}


def release_year_expr(title: str) -> str:
    """Build an expression that extracts the release year from a title."""
    return f"TRY_CAST(regexp_extract({title}, '(?s)([0-9]{{4}}).$', 1) AS INTEGER)"


def featured(source: str, catalogue: str = "movies") -> str:
    """Build a query that adds the four time features to ``source``."""
    return f"""
    SELECT s.*, month({RATING_TIMESTAMP})::INTEGER AS month_rating, {release_year_expr("c.title")} AS year_release,
           year({RATING_TIMESTAMP})::INTEGER AS year_rating, year_rating - year_release AS years_lapsed
    FROM {source} s LEFT JOIN {catalogue} c ON s.movie_id = c.movie_id"""


def stratified_sample_ctes(name: str, source: str, seed: int, denominator: int) -> str:
    """Build CTEs that flag ``1 / denominator`` of each rating stratum in ``source`` as held out.

    The final CTE, ``name``, adds the ``stratum``, ``held`` and ``known`` columns.
    """
    return f"""
{name}_breaks AS (
    SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS edge FROM {source}),
{name}_strata AS (
    SELECT user_id, movie_id, rating, ts,
           greatest((SELECT count(*) FROM {name}_breaks WHERE edge < rating), 1)::INTEGER AS stratum
    FROM {source}),
{name}_flags AS MATERIALIZED (
    SELECT *, row_number() OVER (
                  PARTITION BY stratum
                  ORDER BY md5(concat_ws(':', {seed}, user_id, movie_id, ts)), rating
              ) <= (count(*) OVER (PARTITION BY stratum) + {denominator - 1}) // {denominator} AS held
    FROM {name}_strata),
{name} AS (
    SELECT *, user_id IN (SELECT user_id FROM {name}_flags WHERE NOT held)
              AND movie_id IN (SELECT movie_id FROM {name}_flags WHERE NOT held) AS known
    FROM {name}_flags)"""


def fitted(
    source_query: str, name: str = "fitted", variant: str = "lam", left_out: str = "''"
) -> str:
    """Build CTEs, ending in ``name``, that add mu, the six effects, their counts and predictions.

    ``source_query`` must provide the penalty ``lam`` and a ``learn`` flag marking training rows.
    One model is fitted per value of ``variant``. ``pred`` is null if any key is unseen in
    training, whereas ``base`` treats the missing effect as zero.
    """
    ctes = [
        f"""{name}_0 AS (
    SELECT *, avg(rating) FILTER (learn) OVER (PARTITION BY {variant}) AS mu FROM ({source_query}))"""
    ]
    residual = "rating - mu"
    for index, (effect, key) in enumerate(EFFECTS.items()):
        ctes.append(f"""{name}_{index + 1} AS (
    SELECT *, count(*) FILTER (learn) OVER same AS n_{effect},
           CASE WHEN {left_out} = '{key}' THEN 0
                ELSE sum({residual}) FILTER (learn) OVER same / (n_{effect} + lam) END AS {effect}
    FROM {name}_{index} WINDOW same AS (PARTITION BY {variant}, {key}))""")
        residual += f" - {effect}"
    ctes.append(f"""{name} AS MATERIALIZED (
    SELECT *, mu + {" + ".join(EFFECTS)} AS pred,
           mu + {" + ".join(f"coalesce({effect}, 0)" for effect in EFFECTS)} AS base,
           {" + ".join(f"({effect} IS NULL)::INTEGER" for effect in EFFECTS)} AS n_unseen
    FROM {name}_{len(EFFECTS)})""")
    return ",\n".join(ctes)


def effect_rows(name: str = "fitted") -> str:
    """Build a query for the global mean and effects in the fitted CTE, with one row per key."""
    selects = [
        f"""SELECT 'mu' AS effect, 0::BIGINT AS key_value, count(*) AS n,
                   avg(rating) AS effect_value FROM {name}""",
        *(
            f"SELECT '{effect}', {key}, count(*), min({effect}) FROM {name} GROUP BY {key}"
            for effect, key in EFFECTS.items()
        ),
    ]
    return "\nUNION ALL ".join(selects)


def rmse(prediction: str, condition: str = "true") -> str:
    """Build an RMSE aggregate over rows matching ``condition``, ignoring null predictions."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)) FILTER ({condition}))"


USABLE_CTE = (
    f"usable AS (SELECT user_id, movie_id, rating, ts FROM ratings WHERE {IS_USABLE})"
)
MESSAGES_CTE = f"messages AS (SELECT DISTINCT * FROM rating_feed WHERE {IS_USABLE})"
FEATURES_CTES = f"{USABLE_CTE}, features AS ({featured('usable')})"

HOLDOUT_SPLIT_CTES = f"""{stratified_sample_ctes("tenth", "usable", 1, 10)},
holdout AS (
    SELECT user_id, movie_id, rating, ts,
           CASE WHEN held AND known THEN 'validation' ELSE 'train' END AS side,
           held AND NOT known AS returned
    FROM tenth),
train AS (SELECT * FROM holdout WHERE side = 'train')"""
HOLDOUT_CTES = f"{USABLE_CTE}, {HOLDOUT_SPLIT_CTES}"
MODELLING_CTES = f"{HOLDOUT_CTES}, modelling AS ({featured('holdout')})"

TUNING_CTES = f"""{stratified_sample_ctes("fifth", "train", 820, 5)},
tuning AS (
    SELECT user_id, movie_id, rating, ts,
           CASE WHEN NOT held THEN 'tune_train' WHEN known THEN 'tune_test' ELSE 'discarded' END
               AS side
    FROM fifth)"""

PARSED_RATINGS_CTES = r"""
rating_fields AS (
    SELECT line_no, list_transform(string_split(regexp_replace(raw_line, '\r$', ''), '::'),
                                   lambda field: trim(field, ' ')) AS f
    FROM rating_lines),
rating_status AS (
    SELECT *, CASE WHEN len(f) <> 4 THEN 'field_count'
                   WHEN NOT (f[1] ~ '^[0-9]{1,18}$' AND f[2] ~ '^[0-9]{1,18}$'
                             AND f[3] ~ '^[0-9]+(\.[0-9]+)?$' AND f[4] ~ '^[0-9]{1,10}$')
                       THEN 'bad_value'
                   WHEN TRY_CAST(f[3] AS DOUBLE) <= 5 THEN 'ok'
                   ELSE 'off_scale' END AS status
    FROM rating_fields),
parsed_ratings AS (
    SELECT line_no, if(status = 'ok', TRY_CAST(f[1] AS BIGINT), NULL) AS user_id,
           if(status = 'ok', TRY_CAST(f[2] AS BIGINT), NULL) AS movie_id,
           if(status = 'ok', TRY_CAST(f[3] AS DOUBLE), NULL) AS rating,
           if(status = 'ok', TRY_CAST(f[4] AS BIGINT), NULL) AS ts, status
    FROM rating_status)"""

PARSED_MOVIES_CTES = r"""
movie_fields AS (
    SELECT line_no, string_split(regexp_replace(raw_line, '\r$', ''), '::') AS f FROM movie_lines),
parsed_movies AS (
    SELECT line_no, if(f[1] ~ '^ *[0-9]{1,18} *$', TRY_CAST(f[1] AS BIGINT), NULL) AS movie_id,
           coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM movie_fields),
edition AS (
    SELECT movie_id, title, genres FROM parsed_movies WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)"""
