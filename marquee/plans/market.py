"""The market runs: correlations of city statistics with store measures, and revenue models.

``MarketPipeline`` declares the stages over a folder of tables; the functions at the bottom
take ``(spark, folder)`` and return one result each. ``market_correlations`` writes the
correlation matrix and the ranked list; ``market_regression`` tabulates every model score.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marquee.operators import market, models, svr
from marquee.session import run_dir, write_table
from marquee.sources.tables import read_market

N_VARS = 3


class MarketPipeline:
    """All stages of the market runs over the tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, n_vars: int = N_VARS):
        self.spark = spark
        self.sheets = read_market(spark, folder)
        self.n_vars = n_vars

    @cached_property
    def measures(self) -> list[str]:
        return market.store_measure_names(self.sheets.stores, self.n_vars)

    @cached_property
    def store_long(self) -> DataFrame:
        return market.store_measure_pivot(self.sheets.stores, self.measures)

    @cached_property
    def city_long(self) -> DataFrame:
        return market.city_statistic_pivot(self.sheets.cities)

    @cached_property
    def pairs(self) -> DataFrame:
        return market.pairwise_correlations(self.city_long, self.store_long, self.measures)

    @cached_property
    def n_cities(self) -> int:
        return market.statistic_cities(self.sheets.cities).count()

    @cached_property
    def incomplete(self) -> DataFrame:
        return market.incomplete_features(self.city_long, self.n_cities)

    @cached_property
    def complete(self) -> DataFrame:
        return market.complete_features(self.city_long, self.incomplete)

    @cached_property
    def normalized(self) -> DataFrame:
        return market.mean_normalize(self.complete)

    @cached_property
    def training(self) -> DataFrame:
        return market.training_table(self.normalized, self.store_long)

    @cached_property
    def feature_names(self) -> list[str]:
        return market.feature_names(self.normalized)


def pairwise_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return MarketPipeline(spark, folder).pairs


def market_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Whole correlations run: writes the matrix and the ranked list, returns the list."""
    run = MarketPipeline(spark, folder)
    out = run_dir(spark, "market_correlations")
    pairs = write_table(run.pairs, f"{out}/pairs")
    write_table(market.correlation_matrix(pairs, run.measures), f"{out}/matrix")
    return write_table(market.ranked_correlations(pairs), f"{out}/ranked")


def strongest_statistic_per_measure(spark: SparkSession, folder: str) -> DataFrame:
    return market.strongest_statistic_per_measure(MarketPipeline(spark, folder).pairs)


def unmatched_cities(spark: SparkSession, folder: str) -> DataFrame:
    run = MarketPipeline(spark, folder)
    return market.unmatched_cities(
        market.statistic_cities(run.sheets.cities), market.store_cities(run.sheets.stores)
    )


def repeated_store_blocks(spark: SparkSession, folder: str) -> DataFrame:
    run = MarketPipeline(spark, folder)
    return market.repeated_store_blocks(run.sheets.stores, run.measures)


def incomplete_features(spark: SparkSession, folder: str) -> DataFrame:
    return MarketPipeline(spark, folder).incomplete


def complete_features(spark: SparkSession, folder: str) -> DataFrame:
    return MarketPipeline(spark, folder).complete


def mean_normalized_features(spark: SparkSession, folder: str) -> DataFrame:
    return MarketPipeline(spark, folder).normalized


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    return MarketPipeline(spark, folder).training


# --- models --------------------------------------------------------------------------------

KEEP = 90
FOLDS = 5


class ModelRun:
    """Training table, its folds and per-fold moments, shared by every model query."""

    def __init__(self, spark: SparkSession, folder: str, k: int = FOLDS, n_vars: int = N_VARS):
        self.market = MarketPipeline(spark, folder, n_vars)
        out = run_dir(spark, "market_models")
        # Names, folds and training passes all read these rows, so each table is computed once.
        self.market.normalized = write_table(self.market.normalized, f"{out}/normalized")
        self.market.training = write_table(self.market.training, f"{out}/training")
        self.names = self.market.feature_names
        folded, self.n = models.with_folds(self.market.training, k)
        self.folded = write_table(folded, f"{out}/folded")
        self.moments = models.fold_moments(self.folded, len(self.names))
        self.k = k

    def rows(self, *, without: int | None = None) -> models.Moments:
        """Moments of every row, or of every row outside fold ``without``."""
        parts = [m for fold, m in self.moments.items() if fold != without]
        total = parts[0]
        for m in parts[1:]:
            total = total + m
        return total

    def fit(self, model: str, *, without: int | None = None) -> models.Fit:
        return models.SOLVERS[model](self.rows(without=without))

    def eliminated_fit(self, model: str, keep: int, *, without: int | None = None):
        m = self.rows(without=without)
        solver = models.SOLVERS[model]
        kept, rank = models.eliminate(m, solver, keep)
        return solver(m, kept), kept, rank


def _terms(spark: SparkSession, names: list[str], fit: models.Fit) -> DataFrame:
    return spark.createDataFrame(
        models.coefficient_table(names, fit), "term string, coefficient double"
    )


def ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    run = ModelRun(spark, folder)
    return _terms(spark, run.names, run.fit("ridge"))


def lasso_fit(spark: SparkSession, folder: str) -> DataFrame:
    run = ModelRun(spark, folder)
    return _terms(spark, run.names, run.fit("lasso"))


def lasso_selected_features(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    terms = lasso_fit(spark, folder)
    return terms.filter((F.col("term") != "(intercept)") & (F.abs("coefficient") >= 1e-8))


def ridge_predictions(spark: SparkSession, folder: str) -> DataFrame:
    run = ModelRun(spark, folder)
    return models.predictions(run.market.training, run.fit("ridge"))


def training_scores(spark: SparkSession, folder: str) -> DataFrame:
    run = ModelRun(spark, folder)
    fits = [(name, 0, run.fit(name)) for name in ["ridge", "lasso"]]
    return models.score(run.folded, fits).select("model", "r2")


def cross_validated_scores(spark: SparkSession, folder: str) -> DataFrame:
    run = ModelRun(spark, folder)
    fits = [
        (name, k, run.fit(name, without=k))
        for name in ["ridge", "lasso"]
        for k in range(1, run.k + 1)
    ]
    return models.score(run.folded, fits)


def feature_elimination(spark: SparkSession, folder: str, keep: int = KEEP) -> DataFrame:
    run = ModelRun(spark, folder)
    rows = []
    for name in ["ridge", "lasso"]:
        _, kept, rank = run.eliminated_fit(name, keep)
        rows += [
            (name, feature, int(rank[j]), bool(kept[j])) for j, feature in enumerate(run.names)
        ]
    return spark.createDataFrame(
        rows, "model string, feature string, rank int, selected boolean"
    )


def eliminated_cv_scores(spark: SparkSession, folder: str, keep: int = KEEP) -> DataFrame:
    run = ModelRun(spark, folder)
    fits = []
    for name in ["ridge", "lasso"]:
        fits.append((name, 0, run.eliminated_fit(name, keep)[0]))
        for k in range(1, run.k + 1):
            fits.append((name, k, run.eliminated_fit(name, keep, without=k)[0]))
    return models.score(run.folded, fits)


def feature_count_selection(spark: SparkSession, folder: str) -> DataFrame:
    """How well Ridge and Lasso predict with every number of features, over two folds, and the best number."""
    run, rows = ModelRun(spark, folder, k=2), []
    for name, solver in models.SOLVERS.items():
        scores = [
            [models.r2_from_moments(held_out, fit) for _, fit in models.elimination_path(run.rows(without=fold), solver)]
            for fold, held_out in run.moments.items()
        ]
        known = [[r2 for r2 in at if r2 is not None] for at in zip(*scores)]
        means = [sum(r2s) / len(r2s) if r2s else None for r2s in known][::-1]  # from one feature up
        rounded = [-np.inf if mean is None else round(mean, 6) for mean in means]
        best = rounded.index(max(rounded)) if rounded else None
        rows += [(name, at + 1, mean, at == best) for at, mean in enumerate(means)]
    return spark.createDataFrame(rows, "model string, features int, mean_r2 double, selected boolean")


def new_city_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge's prediction for every city with statistics but no known store revenue."""
    run = ModelRun(spark, folder)
    without_store = market.city_features(run.market.normalized).join(run.market.training, "city", "left_anti")
    return without_store.select("city", models.prediction(run.fit("ridge")).alias("prediction"))


# --- support vector regression --------------------------------------------------------------


def _svr_specs(run: ModelRun, p: int) -> list:
    return [
        svr.Spec(fold, None if fold == 0 else fold, np.ones(p, bool))
        for fold in range(0, run.k + 1)
    ]


def linear_svr_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Linear SVR (C 1, epsilon 0.2) on all training cities: weights and intercept."""
    run = ModelRun(spark, folder)
    p = len(run.names)
    fit = svr.fit_many(run.folded, p, [svr.Spec("all", None, np.ones(p, bool))])["all"]
    rows = [(name, float(w), fit.intercept) for name, w in zip(run.names, fit.weights)]
    return spark.createDataFrame(rows, "term string, coefficient double, intercept double")


def linear_svr_fit_scores(spark: SparkSession, folder: str) -> DataFrame:
    """R² of the linear SVR on its training cities (fold 0) and on five folds, with each fit's proven objective."""
    run = ModelRun(spark, folder)
    p = len(run.names)
    proven = svr.prove(run.folded, p, svr.fit_many(run.folded, p, _svr_specs(run, p)))
    objectives = spark.createDataFrame([(fold, objective) for fold, (_, objective) in proven.items()], "fold int, objective double")
    scores = models.score(run.folded, [("linear_svr", fold, fit) for fold, (fit, _) in proven.items()])
    return objectives.join(scores, "fold").select("fold", "objective", "r2")


def _linear_svr_rows(run: ModelRun, keep: int) -> list[tuple[str, bool, models.Fit, int]]:
    p = len(run.names)
    plain = svr.fit_many(run.folded, p, _svr_specs(run, p))
    keys = [(fold, None if fold == 0 else fold) for fold in range(0, run.k + 1)]
    pruned = svr.eliminate_many(run.folded, p, keys, keep, start=plain)
    out = [("linear_svr", False, plain[f], f) for f in plain]
    out += [("linear_svr", True, pruned[f][0], f) for f in pruned]
    return out


def _score_rows(run: ModelRun, rows) -> DataFrame:
    fits = [(f"{model}|{int(eliminated)}", fold, fit) for model, eliminated, fit, fold in rows]
    scored = models.score(run.folded, fits)
    from pyspark.sql import functions as F

    parts = F.split("model", r"\|")
    return scored.select(
        parts[0].alias("model"),
        (parts[1] == "1").alias("eliminated"),
        "fold",
        "r2",
    )


def linear_svr_scores(spark: SparkSession, folder: str, keep: int = KEEP) -> DataFrame:
    """Training (fold 0) and five-fold R² of the linear SVR, with and without elimination."""
    run = ModelRun(spark, folder)
    return _score_rows(run, _linear_svr_rows(run, keep))


def rbf_svr_fit(spark: SparkSession, folder: str, landmarks: int = 512) -> DataFrame:
    """Gaussian-kernel SVR (C 1, epsilon 0.2, gamma 1/p) through Nyström features.

    Returns one row: landmarks used, kernel components kept, intercept and training R².
    """
    run = ModelRun(spark, folder)
    p = len(run.names)
    mapped, components = svr.nystroem(run.folded, p, landmarks=landmarks)
    mapped = mapped.cache()
    fit = svr.fit_many(mapped, components, [svr.Spec("all", None, np.ones(components, bool))])
    r2 = models.score(mapped, [("rbf_svr", 0, fit["all"])]).first()["r2"]
    used = min(landmarks, run.n)
    return spark.createDataFrame(
        [("rbf_svr", used, components, 1.0 / p, fit["all"].intercept, r2)],
        "model string, landmarks int, components int, gamma double, intercept double, "
        "training_r2 double",
    )


def market_regression(spark: SparkSession, folder: str, keep: int = KEEP) -> DataFrame:
    """Whole regression run: training and fold R² of every model, with and without elimination.

    Ridge, Lasso and the linear SVR are scored on all features and after eliminating to
    ``keep``; the RBF model has no coefficients to eliminate by, so it is scored once.
    """
    run = ModelRun(spark, folder)
    p = len(run.names)
    rows = []
    for name in ["ridge", "lasso"]:
        for fold in range(0, run.k + 1):
            without = None if fold == 0 else fold
            rows.append((name, False, run.fit(name, without=without), fold))
            rows.append((name, True, run.eliminated_fit(name, keep, without=without)[0], fold))
    rows += _linear_svr_rows(run, keep)
    linear = _score_rows(run, rows)
    mapped, components = svr.nystroem(run.folded, p)
    mapped = mapped.cache()
    rbf = svr.fit_many(mapped, components, [
        svr.Spec(fold, None if fold == 0 else fold, np.ones(components, bool))
        for fold in range(0, run.k + 1)
    ])
    from pyspark.sql import functions as F

    rbf_scores = models.score(mapped, [("rbf_svr", f, fit) for f, fit in rbf.items()]).select(
        "model", F.lit(False).alias("eliminated"), "fold", "r2"
    )
    return linear.unionByName(rbf_scores)
