"""Hyperparameter search for the boosted-tree model.

:func:`grid_search` scores every setting of a grid by k-fold cross-validation over the
training months, then refits the best setting and scores it on the validation month.
Settings of one depth and all their folds grow in step, so that they share every pass over
the table, and one fit at the largest number of rounds scores the smaller ones, because a
boosted model's first k trees are the k-round model.

:func:`sampled_search` runs seeded random trials drawn from distributions, later trials
sometimes perturbing one of the best earlier ones.  Trials run in batches that share
passes in the same way; a batch's draws depend only on finished batches, so the same seed
gives the same trials.

Every score is stored when it is ready, and a search that was stopped goes on from its log.

Folds are assigned by a hash of the row keys, so they partition the training rows and
repeat exactly across runs and partitionings.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from salecast.plans import boosting
from salecast.plans.boosting import Training
from salecast.plans.modeling import FOLDS, VALIDATION_MONTH, GbtSettings, ModelData
from salecast.sources import store

# Search space of the grid: 4 x 3 x 3 x 2 = 72 settings.
DEFAULT_GRID = {
    "rounds": (100, 500, 1000, 2000),
    "learning_rate": (0.03, 0.1, 0.3),
    "depth": (3, 5, 8),
    "l2_leaf_reg": (3.0, 10.0),
}
# Sampled search: round choices, L2 range, depth choices, learning-rate range.
SAMPLED_ROUNDS = (100, 1100)
SAMPLED_L2 = (1.0, 10.0)
SAMPLED_DEPTHS = (4, 6, 8)
SAMPLED_LEARNING_RATE = (0.01, 0.3)
TRIALS = 100
BATCH = 20

GRID_SCHEMA = ("rounds int, learning_rate double, depth int, l2_leaf_reg double, "
               "cv_rmse double, is_best boolean, holdout_rmse double")
TRIALS_SCHEMA = ("trial_id int, rounds int, l2_leaf_reg double, depth int, "
                 "learning_rate double, holdout_rmse double, is_best boolean")


def grid_search(spark: SparkSession, data: ModelData, root: str, grid: dict = DEFAULT_GRID,
                seed: int = 0) -> DataFrame:
    """Cross-validated score of every grid setting, best one refitted and held out."""
    rounds = sorted(grid["rounds"])
    scores: dict[tuple, float] = {}

    def read_log() -> None:
        for c in store.commits(spark, f"{root}/scores"):
            scores[c["rounds"], c["learning_rate"], c["depth"], c["l2_leaf_reg"]] = c["cv_rmse"]

    read_log()
    for depth in grid["depth"]:
        shapes = [(rate, l2) for rate, l2 in itertools.product(grid["learning_rate"], grid["l2_leaf_reg"])
                  if any((r, rate, depth, l2) not in scores for r in rounds)]
        if not shapes:
            continue
        models = [Training(VALIDATION_MONTH, GbtSettings(rounds[-1], rate, depth, l2, seed), skip_fold=fold)
                  for rate, l2 in shapes for fold in range(FOLDS)]
        errors = boosting.rmse_by_rounds(data.blocks, models, data.grow(models), rounds)
        means = errors.reshape(len(shapes), FOLDS, len(rounds)).mean(1)
        store.commit_all(spark, f"{root}/scores", [
            {"rounds": r, "learning_rate": rate, "depth": depth, "l2_leaf_reg": l2,
             "cv_rmse": float(means[at, step])}
            for at, (rate, l2) in enumerate(shapes) for step, r in enumerate(rounds)])
        read_log()
    wanted = itertools.product(rounds, grid["learning_rate"], grid["depth"], grid["l2_leaf_reg"])
    rows = [(*setting, scores[setting]) for setting in wanted]
    best = min(rows, key=lambda row: (row[4], *row[:4]))
    refit = [Training(VALIDATION_MONTH, GbtSettings(*best[:4], seed))]
    holdout = float(boosting.rmse_by_rounds(data.blocks, refit, data.grow(refit), [best[0]],
                                            VALIDATION_MONTH)[0, 0])
    return spark.createDataFrame(
        [(*row, row is best, holdout if row is best else None) for row in rows], GRID_SCHEMA)


def draw_trial(rng: np.random.Generator, history: list[tuple[dict, float]],
               rounds_choices=SAMPLED_ROUNDS, l2_range=SAMPLED_L2, depths=SAMPLED_DEPTHS,
               lr_range=SAMPLED_LEARNING_RATE, warmup: int = 20) -> dict:
    """One setting: random at first, later often a perturbation of a good trial."""
    fresh = {
        "rounds": int(rng.choice(rounds_choices)),
        "l2_leaf_reg": float(rng.uniform(*l2_range)),
        "depth": int(rng.choice(depths)),
        "learning_rate": float(math.exp(rng.uniform(math.log(lr_range[0]),
                                                    math.log(lr_range[1])))),
    }
    if len(history) < warmup or rng.uniform() < 0.5:
        return fresh
    good = sorted(history, key=lambda h: h[1])[:5]
    base = dict(good[int(rng.integers(len(good)))][0])
    lo, hi = math.log(lr_range[0]), math.log(lr_range[1])
    lr = math.log(base["learning_rate"]) + rng.normal(0, 0.2 * (hi - lo))
    base["learning_rate"] = float(math.exp(min(max(lr, lo), hi)))
    base["l2_leaf_reg"] = float(min(max(base["l2_leaf_reg"] + rng.normal(0, 1.0),
                                        l2_range[0]), l2_range[1]))
    if rng.uniform() < 0.3:
        base["depth"] = fresh["depth"]
    if rng.uniform() < 0.3:
        base["rounds"] = fresh["rounds"]
    return base


def sampled_search(spark: SparkSession, data: ModelData, root: str, trials: int = TRIALS,
                   rounds_choices=SAMPLED_ROUNDS, batch: int = BATCH, seed: int = 0) -> DataFrame:
    """Seeded search in batches, scored on the validation month."""
    rng = np.random.default_rng(seed)
    logged = {int(c["trial_id"]): c["holdout_rmse"] for c in store.commits(spark, f"{root}/trials")}
    history: list[tuple[dict, float]] = []
    while len(history) < trials:
        drawn = [draw_trial(rng, history, rounds_choices, warmup=batch)
                 for _ in range(min(batch, trials - len(history)))]
        ids = range(len(history) + 1, len(history) + len(drawn) + 1)
        waiting = [(i, p) for i, p in zip(ids, drawn) if i not in logged]
        waiting.sort(key=lambda trial: (trial[1]["depth"], trial[1]["rounds"]))
        for (_, rounds), group in itertools.groupby(waiting, lambda t: (t[1]["depth"], t[1]["rounds"])):
            group = list(group)
            models = [Training(VALIDATION_MONTH, replace(GbtSettings(seed=seed), **p)) for _, p in group]
            errors = boosting.rmse_by_rounds(data.blocks, models, data.grow(models), [rounds],
                                             VALIDATION_MONTH)[:, 0]
            found = {i: float(error) for (i, _), error in zip(group, errors)}
            store.commit_all(spark, f"{root}/trials",
                             [{"trial_id": i, **p, "holdout_rmse": found[i]} for i, p in group])
            logged |= found
        history += [(p, logged[i]) for i, p in zip(ids, drawn)]
    best = min(range(len(history)), key=lambda i: (history[i][1], i))
    return spark.createDataFrame(
        [(i + 1, p["rounds"], p["l2_leaf_reg"], p["depth"], p["learning_rate"], score, i == best)
         for i, (p, score) in enumerate(history)], TRIALS_SCHEMA)
