"""The hierarchy over the panel: node series at every level, the node list and leaf membership.

A hierarchy is an ordered list of level columns, root first (``["total", "shop_id",
"item_id"]``). Every prefix of the list is a level; each key combination of a prefix
present in the panel is a node. Depth 0 is the root level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.functions.node_ids import SEPARATOR, id_parts, node_id, unescape_key

DEFAULT_LEVELS = ("total", "shop_id", "item_id")


def level_name(levels: Sequence[str], depth: int) -> str:
    """Name of the level at ``depth``: the level columns joined by '/' (``total/shop_id``)."""
    return SEPARATOR.join(levels[: depth + 1])


def _key_types(df: DataFrame, levels: Sequence[str]) -> dict[str, T.DataType]:
    return {lv: df.schema[lv].dataType for lv in levels}


def _reaching(df: DataFrame, levels: Sequence[str], depth: int, uneven: bool) -> DataFrame:
    """The rows whose branch reaches ``depth``; in an uneven tree a null key ends it above."""
    return df.where(F.col(levels[depth]).isNotNull()) if uneven else df


def _level_select(df: DataFrame, levels: Sequence[str], depth: int, types: dict, extra: list[Column]) -> DataFrame:
    keys = [F.col(lv) if i <= depth else F.lit(None).cast(types[lv]).alias(lv) for i, lv in enumerate(levels)]
    return df.select(node_id([F.col(lv) for lv in levels[: depth + 1]]).alias("unique_id"),
                     F.lit(depth).cast("int").alias("depth"), *keys, *extra)


def aggregate_hierarchy(panel: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS, time_col: str = "ds",
                        measure: str = "y", leaves_unique: bool = False, uneven: bool = False) -> DataFrame:
    """Daily sums at every level: unique_id, depth, the level columns, ds, y.

    Levels are built bottom-up: the leaf level is the panel summed per leaf and day (or
    taken as it is when ``leaves_unique`` says the panel already has one row per leaf and
    day), and each upper level sums the level below it. Each step is a hash aggregate
    whose partial step runs before its shuffle, so the root, which covers every row, only
    receives one partial sum per split and day. Key columns below a node's depth are null.
    In an ``uneven`` tree, leaves may lie above the last level; their lower keys are null.
    """
    levels = list(levels)
    types = _key_types(panel, levels)
    if leaves_unique:
        current = panel.select(*levels, time_col, F.col(measure).cast("double").alias("y"))
    else:
        current = panel.groupBy(*levels, time_col).agg(F.sum(F.col(measure).cast("double")).alias("y"))
    parts = []
    for depth in range(len(levels) - 1, -1, -1):
        parts.append(_level_select(_reaching(current, levels, depth, uneven), levels, depth, types, [F.col(time_col).alias("ds"), F.col("y")]))
        if depth:
            current = current.groupBy(*levels[:depth], time_col).agg(F.sum("y").alias("y"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def leaf_keys(panel: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS) -> DataFrame:
    """The distinct leaf key combinations of a panel."""
    return panel.select(*levels).distinct()


def hierarchy_nodes(leaves: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS, uneven: bool = False) -> DataFrame:
    """Every node once: level, depth, unique_id, parent_id and its key values.

    ``leaves`` holds the distinct leaf keys (or any table with the level columns, such as
    the panel). Upper levels are distinct prefixes of the leaves, a small aggregate each.
    """
    levels = list(levels)
    types = _key_types(leaves, levels)
    base = leaves.select(*levels).distinct()
    parts = []
    for depth in range(len(levels)):
        prefix = base.select(*levels[: depth + 1]).distinct() if depth < len(levels) - 1 else base
        prefix = _reaching(prefix, levels, depth, uneven)
        parent = (node_id([F.col(lv) for lv in levels[:depth]]) if depth else F.lit(None).cast("string"))
        keys = [F.col(lv) if i <= depth else F.lit(None).cast(types[lv]).alias(lv) for i, lv in enumerate(levels)]
        parts.append(prefix.select(F.lit(level_name(levels, depth)).alias("level"),
                                   F.lit(depth).cast("int").alias("depth"),
                                   node_id([F.col(lv) for lv in levels[: depth + 1]]).alias("unique_id"),
                                   parent.alias("parent_id"), *keys))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def summing_matrix(leaves: DataFrame, levels: Sequence[str] = DEFAULT_LEVELS, uneven: bool = False) -> DataFrame:
    """Sparse summing matrix: one (unique_id, leaf_id) pair per node and leaf below or equal to it.

    Each distinct leaf emits its ancestors' ids, a narrow explode with no join.
    """
    levels = list(levels)
    base = leaves.select(*levels).distinct()
    ancestors = [node_id([F.col(lv) for lv in levels[: d + 1]]) for d in range(len(levels))]
    if uneven:
        ancestors = [F.when(F.col(lv).isNotNull(), a) for lv, a in zip(levels, ancestors)]
    pairs = base.select(F.explode(F.array(*ancestors)).alias("unique_id"), F.coalesce(*reversed(ancestors)).alias("leaf_id"))
    return pairs.where("unique_id is not null") if uneven else pairs


def leaf_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes without children, at whatever depth."""
    return nodes.join(nodes.select(F.col("parent_id").alias("unique_id")), "unique_id", "left_anti")


def split_ids(df: DataFrame, levels: Sequence[str], types: dict[str, T.DataType] | None = None,
              id_col: str = "unique_id", keep: Sequence[str] = ()) -> DataFrame:
    """Turn node ids back into one typed column per level, undoing the escaping.

    Parts below a node's depth come back null; ``types`` gives each level's type (text
    by default). The id column itself is dropped; ``keep`` lists columns to carry along.
    """
    types = types or {}
    parts = id_parts(id_col)
    cols = []
    for i, lv in enumerate(levels):
        text = unescape_key(F.get(parts, i))
        target = types.get(lv, T.StringType())
        cols.append((text if isinstance(target, T.StringType) else text.cast(target)).alias(lv))
    return df.select(*keep, *cols)


def select_level(forecasts: DataFrame, nodes: DataFrame, level: str) -> DataFrame:
    """Rows of ``forecasts`` whose node belongs to the named level (a semi join to the node list)."""
    wanted = nodes.where(F.col("level") == F.lit(level)).select("unique_id")
    return forecasts.join(wanted, "unique_id", "left_semi")


def coherence_check(series: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per non-leaf node and day: its stored y, the sum and count of its children's rows, and the gap.

    Children's rows are summed by (parent, day) with a partial aggregate, then matched to
    the parents' own rows; a parent with a missing child row shows a smaller count.
    """
    links = nodes.where(F.col("parent_id").isNotNull()).select("unique_id", "parent_id")
    children = (series.select("unique_id", "ds", "y").join(links, "unique_id")
                .groupBy("parent_id", "ds")
                .agg(F.sum("y").alias("children_y"), F.count(F.lit(1)).alias("children")))
    parents = nodes.join(links.select(F.col("parent_id").alias("unique_id")).distinct(), "unique_id", "left_semi")
    own = series.join(parents.select("unique_id"), "unique_id", "left_semi").select("unique_id", "ds", "y")
    joined = own.join(children.withColumnRenamed("parent_id", "unique_id"), ["unique_id", "ds"], "left")
    return joined.select("unique_id", "ds", "y",
                         F.coalesce("children_y", F.lit(0.0)).alias("children_y"),
                         F.coalesce("children", F.lit(0)).cast("bigint").alias("children"),
                         (F.col("y") - F.coalesce("children_y", F.lit(0.0))).alias("gap"))
