"""Aggregation and join helpers for data with skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from loadcast.session import task_count
from loadcast.sources.folders import materialize

MAX_BROADCAST_IDS = 2_000_000


def select_texts_with_id(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols` from rows with a non-null id. Null text becomes an empty string."""
    text = coalesce("text", lit("")).alias("text")
    return docs.select(col("doc_id").cast("long"), text, *extra_cols).filter(
        col("doc_id").isNotNull()
    )


def lane(salt_by: str, n_salts: Column | int) -> Column:
    """Hash the `salt_by` column to a uniform salt in `[0, n_salts)` that is deterministic across task retries."""
    return pmod(xxhash64(salt_by), lit(n_salts)).cast("int")


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint if `ids` has at most `MAX_BROADCAST_IDS` rows. Expects a narrow, materialized DataFrame."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `excluded`, preserving all columns."""
    ids = broadcast_if_small(materialize(excluded.select("doc_id"), "dropped"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def with_group_leader(
    df: DataFrame, keys: Sequence[str], id_col: str, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Add each row's `group_size` and `leader_id`, the group's `agg_func` (`F.min` or `F.max`) of `id_col`.

    Groups are salted, so a task handles either part of a large group or one partial aggregate per salt.
    """
    salted = df.withColumn("salt", lane(id_col, task_count(df.sparkSession)))
    partials = salted.groupBy(*keys, "salt").agg(
        agg_func(id_col).alias("leader_id"), count("*").alias("group_size")
    )
    window = Window.partitionBy(*keys)
    totals = {
        "leader_id": agg_func("leader_id").over(window),
        "group_size": F.sum("group_size").over(window),
    }
    return salted.join(partials.withColumns(totals), [*keys, "salt"]).drop("salt")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join `df` to `lookup`, which must have at most one row per `key`.

    The join key is salted using `salt_by`. Each lookup row is replicated only to the salts that occur for its key.
    """
    salted = df.withColumn("salt", lane(salt_by, task_count(df.sparkSession)))
    replicated = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "salt"], "left").drop("salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from `node` to a smaller `parent`, return each node with its component's minimum as `parent`.

    Component roots are omitted. Alternates large-star and small-star steps (Kiveris et al., 2014), which never
    increases the edge count and converges in a logarithmic number of iterations on a path graph.
    """
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        min_parents = edges.groupBy(col("node").alias("parent")).agg(
            F.min("parent").alias("lowest")
        )
        edges = salted_left_join(edges, min_parents, "parent", "node")
        edges = materialize(
            edges.select("node", coalesce("lowest", "parent").alias("parent")), "links"
        )
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        child = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("parent")
        )
        edges = edges.join(min_parents, "node").select(
            child.alias("node"), col("lowest").alias("parent")
        )
        edges = materialize(edges.distinct(), "links")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    return (
        endpoints.groupBy("node")
        .agg((F.max("is_child") * count("*")).alias("uses"))
        .filter("uses > 1")
        .isEmpty()
    )
