"""Grid search over the ALS rank and regularization penalty, using only the training data."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from halfstar.functions.metrics import rmse
from halfstar.models import factors
from halfstar.models.factors import Settings
from halfstar.operators.ranking import mark_best
from halfstar.operators.splitting import split_for_tuning
from halfstar.session import map_concurrently
from halfstar.sources.literals import create_literal_df

RANKS = (5, 10, 20)
PENALTIES = (0.05, 0.1, 0.2)

_RESULT_SCHEMA = (
    "n_factors int, penalty double, n_train bigint, n bigint, rmse_mean double, "
    "train_rmse double, rmse double"
)


def run_grid_search(
    train: DataFrame,
    ranks: Sequence[int] = RANKS,
    penalties: Sequence[float] = PENALTIES,
) -> DataFrame:
    """Return train and test RMSE on the tuning split per rank and penalty, flagging the ``best``.

    ``rmse_mean`` is the baseline test RMSE from always predicting the mean.
    """
    spark = train.sparkSession
    split = split_for_tuning(train)
    candidates = [
        Settings(rank, penalty) for rank, penalty in product(ranks, penalties)
    ]

    trials = factors.evaluate_candidates(split.train, split.test, candidates)
    mean = lit(trials[0].mean).cast("double")
    n_test, rmse_mean = split.test.agg(count("*"), rmse(mean)).first()
    results = [
        (
            config.rank,
            config.penalty,
            trial.n,
            n_test,
            rmse_mean,
            trial.train_rmse,
            trial.rmse,
        )
        for config, trial in zip(candidates, trials)
    ]
    return mark_best(
        create_literal_df(spark, results, _RESULT_SCHEMA),
        len(results),
        "rmse",
        "n_factors",
        "penalty",
    )
