"""Train stage: node series, tree, membership, one model per node and the configuration."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import ets, ets_auto, evaluate, hierarchy
from tillcast.session import materialize, temporary_tables
from tillcast.sources.bundle import Bundle, config_frame, load_bundle, load_models, read_series
from tillcast.sources.storage import (input_identity, is_complete, join_path, match_parameters, path_exists,
                                      stored_parameters, write_table)

DEFAULT_LEVELS = ("total", "shop_id", "item_id")
FIXED_LEVEL_ALPHAS = {0: 0.1, 1: 0.2, 2: 0.3}
SEASON_GAMMA = 0.05
# Models are fitted and stored in batches, of which a stopped fit loses at most one. Every batch reads all node
# values, so there are only so many of them however large the tree is; a small tree has batches of 200 nodes per core.
BATCH_NODES_PER_CORE = 200
MOST_BATCHES = 8

__all__ = ["train_bundle_tables", "load_bundle", "fit_models", "Bundle"]


def fit_models(series: DataFrame, fit: str = "auto", season_length: int = 30,
               forms: Sequence[str] = ets_auto.ALL_FORMS,
               alphas: Mapping[int, float] | float = FIXED_LEVEL_ALPHAS) -> DataFrame:
    """One model row per node.

    ``fit`` is the automatic search ('auto'), the fixed level-only model ('level'), the additive
    season with fixed weights ('season') or the fixed model that passed a back-test best ('backtest').
    """
    if fit == "auto":
        return ets_auto.fit_auto(series, season_length, forms)
    if fit == "level":
        return ets.fit_level(series, alphas)
    if fit == "season":
        nodes = ets.ordered_values(series)
        whole = F.when(F.col("n_obs") >= season_length, F.col("ys")).otherwise(F.raise_error(F.lit("a series is shorter than its season")))
        return ets.fit_seasonal(nodes.withColumn("ys", whole), alphas, SEASON_GAMMA, season_length)
    if fit == "backtest":
        return evaluate.fit_by_backtest(series, alphas, season_length)
    raise ValueError(f"fit must be 'auto', 'level', 'season' or 'backtest', not {fit!r}")


def batch_count(nodes: int, cores: int, batch_nodes: int | None = None) -> int:
    """In how many batches to fit ``nodes`` models; ``batch_nodes`` fixes the size of a batch."""
    if batch_nodes:
        return math.ceil(nodes / batch_nodes)
    return min(math.ceil(nodes / (BATCH_NODES_PER_CORE * cores)), MOST_BATCHES)


def fit_missing(series: DataFrame, path: str, old_models: DataFrame | None = None, batch_nodes: int | None = None, **fit) -> None:
    """Bring the models stored under ``path`` up to ``series``, fitting only what is missing.

    A model belongs to the digest of the series that it was fitted on. Nodes whose digest is
    among ``old_models`` keep that model as it is. The others are fitted and stored in
    batches; after a stop, the next call fits the nodes that no stored batch holds.
    """
    spark = series.sparkSession
    nodes = materialize(ets.ordered_values(series), "node-values")
    kept = join_path(path, "batch=kept")
    if old_models is not None and not is_complete(spark, kept):
        write_table(old_models.join(nodes.select("unique_id", "series_digest"), ["unique_id", "series_digest"], "left_semi"), kept)
    stored = load_models(spark, path).select("unique_id") if path_exists(spark, path) else None
    missing = nodes if stored is None else materialize(nodes.join(stored, "unique_id", "left_anti"), "nodes-to-fit")
    batches = batch_count(missing.count(), spark.sparkContext.defaultParallelism, batch_nodes)
    for b in range(batches):
        part = missing.where(F.pmod(F.xxhash64("unique_id"), F.lit(batches)) == b) if batches > 1 else missing
        # Numbered on from what earlier calls stored.
        number = next(n for n in range(b, 1 << 31) if not is_complete(spark, join_path(path, f"batch={n}")))
        write_table(fit_models(part, **fit), join_path(path, f"batch={number}"))
    if not batches and stored is None:
        write_table(fit_models(nodes, **fit), join_path(path, "batch=0"))


def train_bundle_tables(panel: DataFrame, path: str, levels: Sequence[str] = DEFAULT_LEVELS,
                        season_length: int = 30, fit: str = "auto",
                        forms: Sequence[str] = ets_auto.ALL_FORMS,
                        alphas: Mapping[int, float] | float = FIXED_LEVEL_ALPHAS,
                        batch_nodes: int | None = None, panel_unique: bool = True,
                        old_bundle_path: str | None = None, uneven: bool = False,
                        series: DataFrame | None = None, grain: str = "day") -> Bundle:
    """Build and store the bundle under ``path``, then load it back.

    Each table is written once; a rerun after a stop skips committed tables and fits only
    nodes without a stored model. ``old_bundle_path`` names an earlier bundle whose models
    are kept for nodes with unchanged series, if it was fitted by the same rules. In an
    ``uneven`` tree, null keys end a branch above the last level. ``series`` passes node
    series that are stored elsewhere; the bundle then has none of its own. ``grain`` tells
    whether the panel has a row for each day or each month. Fails if
    ``path`` holds a bundle of another panel or other parameters.
    """
    spark = panel.sparkSession
    levels = list(levels)
    rules = {"season_length": season_length, "fit": fit, "grain": grain, "forms": list(forms),
             "alphas": alphas if isinstance(alphas, float) else {str(d): a for d, a in alphas.items()}}
    match_parameters(spark, join_path(path, "parameters"), levels=levels, panel=input_identity(panel), **rules)
    types = {lv: panel.schema[lv].dataType for lv in levels}
    series_path = join_path(path, "series")
    if series is None and not is_complete(spark, series_path):
        write_table(hierarchy.aggregate_hierarchy(panel, levels, leaves_unique=panel_unique, uneven=uneven),
                    series_path, "depth")
    with temporary_tables(spark):
        _write_tree(spark, panel, path, levels, types, (season_length, grain), uneven)
    if series is None:
        series = read_series(spark, series_path, levels, types)
    old_models = None
    if old_bundle_path and rules.items() <= stored_parameters(spark, join_path(old_bundle_path, "parameters")).items():
        old_models = load_models(spark, join_path(old_bundle_path, "models"))
    with temporary_tables(spark):
        fit_missing(series.select("unique_id", "depth", "ds", "y"), join_path(path, "models"), old_models, batch_nodes,
                    fit=fit, season_length=season_length, forms=forms, alphas=alphas)
    return load_bundle(spark, path)


def _write_tree(spark: SparkSession, panel: DataFrame, path: str, levels: list[str], types: dict, rhythm: tuple[int, str],
                uneven: bool) -> None:
    # Stored once: every level of the nodes and the membership read the leaves, which are far fewer rows than the panel.
    leaves = hierarchy.leaf_keys(panel, levels)
    if not all(is_complete(spark, join_path(path, name)) for name in ("nodes", "membership")):
        leaves = materialize(leaves, "leaves")
    for name, frame in (("nodes", lambda: hierarchy.hierarchy_nodes(leaves, levels, uneven)),
                        ("membership", lambda: hierarchy.summing_matrix(leaves, levels, uneven)),
                        ("config", lambda: config_frame(spark, levels, types, *rhythm))):
        target = join_path(path, name)
        if not is_complete(spark, target):
            write_table(frame(), target)
