"""Reference implementations of the jobs in pandas and NumPy, independent of the library.

Each job has a ``ReferenceJobs`` method of the same name that returns its expected rows.
"""

import hashlib
import math
import re
from collections import Counter
from functools import cached_property

import numpy as np
import pandas as pd

EFFECT_KEYS = [
    "movie_id",
    "user_id",
    "month_rating",
    "year_release",
    "year_rating",
    "years_lapsed",
]
RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]
NULL_KEY_SENTINEL = -1e9


def rms(errors):
    return math.sqrt(np.mean(np.square(errors))) if len(errors) else None


def compute_shrunk_effects(residuals, keys, penalty=5):
    groups = residuals.groupby(keys)
    return groups.sum() / (groups.size() + penalty)


def fit(train, penalty=5, keys=EFFECT_KEYS):
    """Return the global mean and each key's effects, fitted sequentially on the residuals."""
    residuals = train["rating"] - train["rating"].mean()
    effects = {}
    for key in keys:
        effects[key] = compute_shrunk_effects(
            residuals, train[key].fillna(NULL_KEY_SENTINEL), penalty
        )
        residuals = residuals - train[key].fillna(NULL_KEY_SENTINEL).map(effects[key])
    return train["rating"].mean(), effects


def parts(model, df):
    """Return the prediction terms as columns: the mean and each effect (NaN for unseen keys)."""
    mu, effects = model
    return pd.DataFrame(
        {"mu": mu}
        | {k: df[k].fillna(NULL_KEY_SENTINEL).map(effects[k]) for k in effects}
    )


def split(df, percent, seed):
    """Split into train, holdout and cold-start rows, stratified by rating.

    Cold-start rows are held-out rows whose user or movie is missing from the training set.
    """
    cut_points = np.unique(np.quantile(df["rating"], [0, 0.25, 0.5, 0.75, 1]))[1:-1]
    hash_keys = (f"{seed}:{r.user_id}:{r.movie_id}:{r.ts}" for r in df.itertuples())
    hashed = df.assign(
        ticket=[hashlib.md5(key.encode()).hexdigest() for key in hash_keys]
    )
    hashed = hashed.sort_values(["ticket", "rating"])
    strata = hashed.groupby(np.searchsorted(cut_points, hashed["rating"]))
    is_holdout = 100 * strata.cumcount() < percent * strata["rating"].transform("size")
    train = hashed[~is_holdout]
    holdout = hashed[is_holdout]
    is_warm = holdout["user_id"].isin(train["user_id"]) & holdout["movie_id"].isin(
        train["movie_id"]
    )
    return train, holdout[is_warm], holdout[~is_warm]


def compute_histogram(values, subset=None):
    width = (max(values) - min(values)) / 29
    origin = width / 2 + width * math.floor((min(values) - width / 2) / width)
    samples = values if subset is None else subset
    bins = Counter(max(math.ceil((x - origin) / width - 1e-8) - 1, 0) for x in samples)
    return [
        (n, origin + n * width, origin + (n + 1) * width, bins[n]) for n in range(30)
    ]


def bandwidth(values):
    spread = min(values.std(), (values.quantile(0.75) - values.quantile(0.25)) / 1.34)
    return (
        0.9 * (spread or values.std() or abs(values.iloc[0]) or 1) * len(values) ** -0.2
    )


def density(values, grid, width):
    distances = (grid[:, None] - values.to_numpy()) / width
    return np.exp(-(distances**2) / 2).mean(axis=1) / (width * math.sqrt(2 * math.pi))


def fit_neighbourhood_model(df):
    """Return the baseline model, the user-movie residual matrix and each movie's neighbours.

    Each neighbour is a tuple of (movie ID, cosine similarity, number of common users).
    """
    model = fit(df, keys=EFFECT_KEYS[:2])
    residuals = df["rating"] - parts(model, df).sum(axis=1)
    matrix = residuals.groupby([df["user_id"], df["movie_id"]]).mean().unstack()
    normalized = matrix.fillna(0) / np.sqrt((matrix**2).sum())
    is_rated = matrix.notna().astype(int)
    cosines = normalized.T @ normalized
    common_users = is_rated.T @ is_rated
    neighbours = {}
    for movie in matrix:
        ranked = (-cosines[movie].round(9).drop(movie)).sort_values(kind="stable")
        candidates = [
            other
            for other in ranked.index
            if ranked[other] < 0 and common_users[movie][other] >= 5
        ]
        neighbours[movie] = [
            (m, cosines[movie][m], common_users[movie][m]) for m in candidates[:20]
        ]
    return model, matrix, neighbours


class ReferenceJobs:
    """Expected job results for the tables in a data directory."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        movies = (
            pd.read_parquet(f"{data_dir}/movies.parquet")
            .fillna("")
            .set_index("movie_id")
        )
        year_texts = movies["title"].str[-5:-1]
        self.years = year_texts[
            [bool(re.fullmatch("[0-9]{4}", text)) for text in year_texts]
        ].astype(float)
        self.genres = {
            movie: {name.strip(" ").lower() for name in raw_genres.split("|")} - {""}
            for movie, raw_genres in movies["genres"].items()
        }
        self.rows = self.featured("ratings")
        initial_train, self.validation, cold_start = split(self.rows, 10, 1)
        self.train = pd.concat([initial_train, cold_start])

    def featured(self, table):
        df = pd.read_parquet(f"{self.data_dir}/{table}.parquet").dropna()
        df = df.query("0 <= rating <= 5").astype(
            {"user_id": int, "movie_id": int, "ts": int}
        )
        rated_at = pd.to_datetime(df["ts"], unit="s").dt
        release_year = df["movie_id"].map(self.years)
        return df.assign(
            month_rating=rated_at.month,
            year_release=release_year,
            year_rating=rated_at.year,
            years_lapsed=rated_at.year - release_year,
            stars=df["rating"].round(),
        )

    @cached_property
    def based(self):
        """Train and validation rows, with the ``residual`` of the regularized baseline model."""
        df = pd.concat(
            [self.train.assign(learn=True), self.validation.assign(learn=False)]
        )
        return df.assign(residual=df["rating"] - parts(fit(self.train), df).sum(axis=1))

    @cached_property
    def predicted(self):
        pred = parts(fit(self.train), self.validation).sum(axis=1, skipna=False)
        return self.validation.assign(pred=pred).dropna(subset="pred")

    def movie_popularity_histogram(self):
        return compute_histogram(np.log10(self.rows["movie_id"].value_counts()))

    def user_activity_histogram(self):
        return compute_histogram(np.log10(self.rows["user_id"].value_counts()))

    def rating_histogram(self):
        return compute_histogram(self.rows["rating"])

    def rating_year_histogram(self):
        for stars, years in self.rows.groupby("stars")["year_rating"]:
            for bin_index, *bin_stats in compute_histogram(
                self.rows["year_rating"], years
            ):
                yield bin_index, stars, *bin_stats

    def rating_density_by_month(self):
        months = self.rows.groupby("month_rating")["rating"]
        ratings = self.rows["rating"]
        width = months.agg(bandwidth).mean()
        grid = np.linspace(ratings.min() - 3 * width, ratings.max() + 3 * width, 512)
        for month, values in months:
            for n, estimate in enumerate(density(values, grid, width)):
                yield month, n, grid[n], width, estimate

    def density_shares(self, column):
        groups = self.rows.dropna(subset=column).groupby("stars")[column]
        grid = np.linspace(self.rows[column].min(), self.rows[column].max(), 512)
        bandwidths = 7 * groups.agg(bandwidth)
        densities = {
            stars: density(values, grid, bandwidths[stars]) for stars, values in groups
        }
        total = sum(densities.values())
        for stars, curve in densities.items():
            for n, estimate in enumerate(curve):
                yield stars, n, grid[n], bandwidths[stars], estimate, estimate / total[
                    n
                ]

    def release_year_density_share(self):
        return self.density_shares("year_release")

    def years_lapsed_density_share(self):
        return self.density_shares("years_lapsed")

    def time_effect_trends(self):
        _, effects = fit(self.rows, penalty=0)
        for name, key in zip(("b_m", "b_y", "b_yr", "b_yl"), EFFECT_KEYS[2:]):
            points = effects[key].drop(NULL_KEY_SENTINEL, errors="ignore")
            x = points.index.to_numpy(float)
            y = points.to_numpy()
            grid = np.linspace(x.min(), x.max(), 80)
            smoother = []
            for centre in grid:
                offsets = (x - centre) / np.sort(abs(x - centre))[
                    int(0.75 * len(x)) - 1
                ]
                sqrt_weights = np.clip(1 - abs(offsets) ** 3, 0, None) ** 1.5
                smoother.append(
                    np.linalg.pinv(np.vander(offsets, 3) * sqrt_weights[:, None])[2]
                    * sqrt_weights
                )
            fitted = np.array(smoother) @ y
            margins = (
                1.96
                * rms(y - np.interp(x, grid, fitted))
                * np.linalg.norm(smoother, axis=1)
            )
            yield from zip(
                [name] * 80, range(80), grid, fitted, fitted - margins, fitted + margins
            )

    def correlation_matrix(self):
        columns = [*RATING_COLUMNS[:3], *EFFECT_KEYS[2:]]
        for i, left_col in enumerate(columns):
            for right_col in columns[:i]:
                pairs = self.rows[[left_col, right_col]].dropna()
                yield left_col, right_col, len(pairs), np.corrcoef(pairs.T)[0, 1]

    def lambda_cross_validation(self):
        df = pd.concat(split(self.train, 20, 820))
        folds = df["ticket"].map(lambda digest: int(digest[:8], 16) % 5)
        errors = [
            [
                rms(
                    parts(fit(df[folds != fold], penalty), holdout).sum(axis=1)
                    - holdout["rating"]
                )
                for fold, holdout in df.groupby(folds)
            ]
            for penalty in range(11)
        ]
        means = np.mean(errors, axis=1)
        stddevs = np.std(errors, axis=1, ddof=1)
        return [(n, 5, means[n], stddevs[n], n == means.argmin()) for n in range(11)]

    def yearly_backtest(self):
        for year, test in list(self.rows.groupby("year_rating"))[1:]:
            train = self.rows[self.rows["year_rating"] < year]
            terms = parts(fit(train, keys=EFFECT_KEYS[:2]), test)
            errors = (
                terms.fillna(0).cumsum(axis=1).sub(test["rating"], axis=0).apply(rms)
            )
            yield year, len(train), len(test), terms.isna().any(axis=1).sum(), *errors

    def ladder_gain_intervals(self):
        step_preds = parts(fit(self.train, 0), self.validation).cumsum(
            axis=1, skipna=False
        )
        squared_errors = step_preds.sub(self.validation["rating"], axis=0) ** 2
        for step in range(2, 8):
            pairs = squared_errors.iloc[:, step - 2 : step].dropna()
            gains = pairs.iloc[:, 0] - pairs.iloc[:, 1]
            mean = gains.mean()
            by_user = (gains - gains.mean()).groupby(self.validation["user_id"])
            std_error = np.linalg.norm(by_user.sum()) / len(gains)
            rmse_drop_pct = 100 * (
                1 - math.sqrt(pairs.iloc[:, 1].sum() / pairs.iloc[:, 0].sum())
            )
            yield step, len(
                gains
            ), mean, std_error, mean - 1.96 * std_error, mean + 1.96 * std_error, rmse_drop_pct

    def effect_ablation(self):
        for ablated_key in ("none", *EFFECT_KEYS):
            model = fit(
                self.train, keys=[key for key in EFFECT_KEYS if key != ablated_key]
            )
            errors = (
                parts(model, self.validation).sum(axis=1) - self.validation["rating"]
            )
            yield ablated_key, len(errors), rms(errors)

    def error_by_support(self):
        supports = (
            self.predicted[key].map(self.train[key].value_counts())
            for key in RATING_COLUMNS[:2]
        )
        buckets = [
            support.map(lambda n: 10 ** (len(str(n)) - 1)) for support in supports
        ]
        for bucket, group in self.predicted.groupby(buckets):
            errors = group["pred"] - group["rating"]
            baseline_errors = self.train["rating"].mean() - group["rating"]
            yield *bucket, len(group), errors.mean(), errors.abs().mean(), rms(
                errors
            ), rms(baseline_errors)

    def prediction_calibration(self):
        for bin_index, group in self.predicted.groupby(
            np.floor(4 * self.predicted["pred"])
        ):
            pred, rating = group["pred"], group["rating"]
            errors = rms(pred - rating), rms(pred.clip(0, 5) - rating)
            yield bin_index, len(group), pred.mean(), rating.mean(), *errors

    def model_genre(self):
        genre_lists = self.based["movie_id"].map(
            lambda movie: sorted(self.genres.get(movie, ()))
        )
        df = (
            self.based.assign(genre=genre_lists)
            .explode("genre")
            .reset_index(names="row")
        )
        train = df[df["learn"]]
        effects = compute_shrunk_effects(train["residual"], train["genre"])
        df["shift"] = df["genre"].map(effects).groupby(df["row"]).transform("mean")
        for genre, group in df.groupby("genre"):
            validation = group[~group["learn"]]
            errors = rms(validation["residual"]), rms(
                validation["residual"] - validation["shift"]
            )
            yield genre, group["learn"].sum(), effects[genre], len(validation), *errors

    def model_daily_activity(self):
        counts = self.based.groupby(["user_id", self.based["ts"] // 86_400])[
            "ts"
        ].transform("size")
        for bucket, group in self.based.groupby(
            counts.map(lambda n: 1 << n.bit_length() - 1)
        ):
            train = group["residual"][group["learn"]]
            validation = group["residual"][~group["learn"]]
            effect = train.sum() / (len(train) + 5)
            yield bucket, len(train), effect, len(validation), rms(validation), rms(
                validation - effect
            )

    def movie_neighbours(self):
        for movie, neighbours in fit_neighbourhood_model(self.rows)[2].items():
            yield from (
                (movie, rank, *neighbour)
                for rank, neighbour in enumerate(neighbours, 1)
            )

    def model_neighbours(self):
        model, residuals, neighbours = fit_neighbourhood_model(self.train)
        baselines = parts(model, self.validation).sum(axis=1)
        for row, baseline in zip(
            self.validation[RATING_COLUMNS].itertuples(index=False), baselines
        ):
            user_residuals = residuals.loc[row.user_id].dropna()
            matches = [
                (cosine, user_residuals[m])
                for m, cosine, _ in neighbours[row.movie_id]
                if m in user_residuals
            ]
            adjustment = sum(cosine * residual for cosine, residual in matches) / (
                1 + sum(c for c, _ in matches)
            )
            yield *row, baseline, len(matches), baseline + adjustment

    def content_recommend(self):
        effects = fit(self.rows, keys=["movie_id"])[1]["movie_id"].to_dict()
        for user, group in self.rows.groupby("user_id"):
            liked, rated = set(group.query("rating >= 4")["movie_id"]), set(
                group["movie_id"]
            )
            profile = Counter(
                genre for movie in liked for genre in self.genres.get(movie, ())
            )
            profile_norm, candidates = math.hypot(*profile.values()), []
            for movie, genres in self.genres.items():
                if movie not in rated and (
                    overlap := sum(profile[genre] for genre in genres)
                ):
                    cosine = overlap / profile_norm / math.sqrt(len(genres))
                    candidates.append((movie, cosine, effects.get(movie, 0)))
            candidates.sort(
                key=lambda item: (-round(item[1], 9), -round(item[2], 9), item[0])
            )
            yield from (
                (user, rank, *item) for rank, item in enumerate(candidates[:10], 1)
            )

    def rating_noise_floor(self):
        deltas_by_bucket = {}
        for _, group in self.rows.groupby(["user_id", "movie_id"]):
            events = sorted(set(zip(group["ts"], group["rating"])))
            if len(events) > 1:
                days = math.ceil((events[-1][0] - events[0][0]) / 86_400)
                bucket = days and 10 ** (len(str(days)) - 1)
                deltas_by_bucket.setdefault(bucket, []).append(
                    events[-1][1] - events[0][1]
                )
        for bucket, deltas in deltas_by_bucket.items():
            mean = np.mean(deltas) if bucket else None
            yield bucket, len(deltas), np.count_nonzero(deltas), mean, rms(
                deltas
            ) / math.sqrt(2)

    def feed_drift(self):
        tables = self.rows, self.featured("rating_feed").drop_duplicates("message_id")
        features = {
            "stars": lambda df: df["stars"],
            "release_decade": lambda df: df["year_release"] // 10 * 10,
            "decades_lapsed": lambda df: df["years_lapsed"] // 10,
        }
        for name, feature in features.items():
            counts = [feature(df).value_counts(dropna=False) for df in tables]
            counts = pd.concat(counts, axis=1, keys=["before", "after"]).fillna(0)
            shares = counts / counts.sum()
            total_variation = (shares["after"] - shares["before"]).abs().sum() / 2
            for value, n, share in zip(
                counts.index, counts.to_numpy(), shares.to_numpy()
            ):
                yield name, (
                    None if math.isnan(value) else value
                ), *n, *share, total_variation

    def additive_steps(self, percents, seeds, penalties):
        """Yield (step, tuned penalty, train count, validation count, unscored count, RMSE) for steps 1-8."""
        initial_train, validation, cold_start = split(self.rows, percents[0], seeds[0])
        train = pd.concat([initial_train, cold_start])
        tuning_train, tuning_test, _ = split(train, percents[1], seeds[1])

        def compute_errors(model, df):
            return (
                parts(model, df)
                .cumsum(axis=1, skipna=False)
                .sub(df["rating"], axis=0)
                .T
            )

        best_penalty = min(
            penalties,
            key=lambda p: rms(
                compute_errors(fit(tuning_train, p), tuning_test).iloc[-1].dropna()
            ),
        )
        unregularized = compute_errors(fit(train, 0), validation)
        tuned = compute_errors(fit(train, best_penalty), validation)
        for step, (_, errors) in enumerate(
            pd.concat([unregularized, tuned[-1:]]).iterrows(), 1
        ):
            metrics = len(train), len(errors), errors.isna().sum(), rms(errors.dropna())
            yield step, best_penalty if step == 8 else None, *metrics
