"""Graph building blocks over hashtag co-occurrence: pair counting with pruning,
connected components by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import hashtags
from postpulse.operators.tokens import sorted_pairs


def post_hashtag_sets(distinct_posts: DataFrame) -> DataFrame:
    """``post_id, tags``: each post's sorted distinct hashtag words."""
    return distinct_posts.select("post_id", F.array_sort(F.array_distinct(hashtags(F.col("text")))).alias("tags"))


def cooccurring_pairs(tag_sets: DataFrame, min_posts: int) -> DataFrame:
    """``tag_a, tag_b, posts`` for pairs together in at least ``min_posts`` posts, with jaccard.

    A pair can only reach ``min_posts`` when both tags do, so every post's tag set
    is first pruned to frequent tags (a-priori pruning); pairs are then generated
    inside each post's pruned set and counted with partial aggregation.
    """
    singles = tag_sets.select("post_id", F.explode("tags").alias("tag"))
    tag_posts = singles.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_posts"))
    frequent = tag_posts.where(F.col("tag_posts") >= min_posts)
    pruned = singles.join(frequent.select("tag"), "tag", "left_semi").groupBy("post_id").agg(
        F.array_sort(F.collect_list("tag")).alias("tags")).where(F.size("tags") >= 2)
    pairs = pruned.select(F.explode(sorted_pairs("tags", "tag_a", "tag_b")).alias("p")).select("p.*")
    counted = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts")).where(
        F.col("posts") >= min_posts)
    a = frequent.select(F.col("tag").alias("tag_a"), F.col("tag_posts").alias("posts_a"))
    b = frequent.select(F.col("tag").alias("tag_b"), F.col("tag_posts").alias("posts_b"))
    joined = counted.join(a, "tag_a").join(b, "tag_b")
    return joined.select("tag_a", "tag_b", "posts",
                         (F.col("posts") / (F.col("posts_a") + F.col("posts_b") - F.col("posts"))).alias("jaccard"))


def connected_components(edges: DataFrame, src: str = "tag_a", dst: str = "tag_b") -> DataFrame:
    """``node, component``: the smallest node reachable from each node with an edge.

    Each round hooks every node to its smallest smaller neighbour, follows those
    pointers to their roots by doubling, and contracts the graph to the links that
    remain between roots. Rounds go on until no link remains; their number grows with
    the logarithm of the graph, not with its diameter. Every step is a reliable
    checkpoint in the shared folder, so that a lost executor's work is read again
    and the joins of the next step can split a hot node over tasks. Edges with a
    null end and loops connect nothing; a node with only loops is its own component.
    """
    ends = edges.select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull())
    links = ends.where("high > low").distinct().checkpoint()
    labels = ends.select(F.explode(F.array("high", "low")).alias("node")).distinct().select(
        "node", F.col("node").alias("component")).checkpoint()
    while not links.isEmpty():
        roots = pointer_roots(links.groupBy("high").agg(F.min("low").alias("root")).withColumnRenamed("high", "node"))
        labels = relabel(labels, "component", roots).checkpoint()
        contracted = relabel(relabel(links, "high", roots), "low", roots)
        links = contracted.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).where(
            "high > low").distinct().checkpoint()
    return labels.select("node", "component")


def pointer_roots(pointers: DataFrame) -> DataFrame:
    """Replace every ``root`` of ``node, root`` by the end of its chain; each chain must fall strictly."""
    pointers = pointers.checkpoint()
    while True:
        further = relabel(pointers.withColumn("before", F.col("root")), "root", pointers).checkpoint()
        pointers = further.select("node", "root")
        if further.where(F.col("root") != F.col("before")).isEmpty():
            return pointers


def relabel(table: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """``table`` with ``column`` replaced by its root where ``roots`` (``node, root``) has one."""
    lookup = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    return table.join(lookup, F.col(column) == F.col("_node"), "left").withColumn(
        column, F.coalesce("_root", column)).drop("_node", "_root")
