"""Prefix filtering for templated lines, which collide in many LSH bands without being similar.

Shingles that occur in exactly the same lines, such as those of one substituted value, are merged
into a token weighted by their count. Each line is represented by its tokens, rarest first. Two
similar lines can differ only by a bounded weight, so their first common token appears early in
both, and they share that token's bucket. If no value is rare, the bucket is still oversized. It is
then split by the second common token, the third and so on, each within the remaining weight by
which the lines may differ.

For a threshold ``t``, similar lines share at least ``t / (1 + t)`` of the sum of their sizes. All
bounds in this module follow from that, so no edge is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erstwhile.llm.cluster import Batches, Stage, map_batches
from erstwhile.llm.line_buckets import LineSimilarity
from erstwhile.llm.texts import Texts
from erstwhile.operators.joins import splittable_join
from erstwhile.operators.rows import union_all

# Split a bucket only if that leaves at most this fraction of the rows to verify.
_MAX_SPLIT_COST_RATIO = 0.9
_EPSILON = 1e-6


def build_prefix_buckets(
    lines: DataFrame, similarity: LineSimilarity, save: Stage
) -> DataFrame:
    """Assign buckets so that any two similar lines with different ``root`` values share one.

    Returns ``bucket``, ``node`` and ``very_rare``. Each such pair shares a bucket that is
    ``very_rare`` for the smaller line.
    """
    tokens = save(_tokenize_lines(lines, similarity, save))

    def split_buckets(parents: DataFrame) -> tuple[DataFrame, DataFrame]:
        members = save(_extend_prefixes(parents, similarity.threshold))
        return members, save(_estimate_bucket_costs(members, similarity.tile_lines))

    initial_columns = dict.fromkeys(
        ("bucket", "common", "smallest"), F.lit(0).cast("long")
    )
    members, buckets = split_buckets(
        tokens.withColumns({**initial_columns, "unseen": F.col("size")})
    )
    finalized = []
    while not (oversized := buckets.filter("is_crowded")).isEmpty():
        parents = splittable_join(
            members, oversized.select("bucket", "smallest"), ["bucket"]
        )
        child_members, child_buckets = split_buckets(
            splittable_join(parents, tokens.select("node", "tokens"), ["node"])
        )
        child_costs = child_buckets.groupBy("parent").agg(
            F.sum("cost").alias("cost_in_parts")
        )
        costs = oversized.select(F.col("bucket").alias("parent"), "cost")
        costs = costs.join(child_costs, "parent", "left")
        is_cheaper = F.zeroifnull("cost_in_parts") <= _MAX_SPLIT_COST_RATIO * F.col(
            "cost"
        )
        split_parents = save(costs.filter(is_cheaper).select("parent"))
        finalized.append(
            _filter_by_buckets(
                members,
                buckets.join(split_parents.toDF("bucket"), "bucket", "left_anti"),
            )
        )
        members, buckets = child_members, child_buckets.join(
            split_parents, "parent", "left_semi"
        )
    return union_all([*finalized, _filter_by_buckets(members, buckets)])


def _tokenize_lines(
    lines: DataFrame, similarity: LineSimilarity, save: Stage
) -> DataFrame:
    """Return the ``size`` and ``tokens`` of each line.

    A token's ``rest`` is its own weight plus that of all more frequent tokens in the line. Shingles
    that occur under only one root count towards the size but produce no token.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in batches:
            ids = batch.select(["node", "root"])
            for texts in Texts.of(batch["line"]).blocks():
                line_idx, shingles = similarity.distinct_shingles(texts)
                columns = {name: ids[name].take(line_idx) for name in ids.column_names}
                sizes = np.bincount(line_idx)[line_idx]
                yield pa.record_batch({**columns, "size": sizes, "shingle": shingles})
                ids = ids[len(texts) :]

    schema = "node bigint, root bigint, size bigint, shingle bigint"
    shingles = save(map_batches(lines, explode_shingles, schema))
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        F.bit_xor(F.xxhash64("node")).alias("token"),
        (F.min("root") < F.max("root")).alias("can_link"),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "token")
    return (
        splittable_join(shingles, save(shingle_stats.filter("can_link")), ["shingle"])
        .groupBy("node", "root", "size", "frequency", "token")
        .agg(F.count("*").alias("weight"))
        .withColumn("rest", F.sum("weight").over(frequency_window))
        .groupBy("node", "root", "size")
        .agg(F.collect_list(F.struct("token", "weight", "rest")).alias("tokens"))
    )


def _extend_prefixes(parents: DataFrame, threshold: float) -> DataFrame:
    """Emit one row per member and token that could be the next one it shares with a similar line.

    ``common`` is the total weight of the bucket's tokens, and ``unseen`` that of the line's later
    tokens. A zero-weight sentinel token groups the lines that need no further common token.
    """

    def can_reach_threshold(remaining_weight: Column, other_size: Column) -> Column:
        min_overlap = threshold / (1 + threshold) * (F.col("size") + other_size)
        return F.col("common") + remaining_weight + _EPSILON >= min_overlap

    def can_extend_prefix(token: Column) -> Column:
        min_other_size = F.greatest("smallest", threshold * F.col("size"))
        return (token["rest"] <= F.col("unseen")) & can_reach_threshold(
            token["rest"], min_other_size
        )

    sentinel = F.struct(
        *[F.lit(0).cast("long").alias(name) for name in ("token", "weight", "rest")]
    )
    next_tokens = F.inline(
        F.filter(F.array_append("tokens", sentinel), can_extend_prefix)
    )
    return parents.select("*", next_tokens).select(
        F.col("bucket").alias("parent"),
        F.xxhash64("bucket", "token").alias("bucket"),
        "node",
        "root",
        "size",
        (F.col("common") + F.col("weight")).alias("common"),
        (F.col("rest") - F.col("weight")).alias("unseen"),
        can_reach_threshold(F.col("rest"), F.col("size")).alias("very_rare"),
    )


def _estimate_bucket_costs(members: DataFrame, tile_lines: int) -> DataFrame:
    """Return the buckets that can connect two roots, with their verification ``cost`` in rows."""
    by_root = members.groupBy("parent", "bucket", "root").agg(
        F.count("*").alias("lines"),
        F.count_if("very_rare").alias("very_rare"),
        F.min("size").alias("smallest"),
    )
    num_lines = F.sum("lines").cast("double")
    num_outliers = F.least(num_lines - F.max("lines"), F.sum("very_rare"))
    outlier_cost = num_lines * F.ceil(
        num_outliers / tile_lines
    ) + num_outliers * F.ceil(num_lines / tile_lines)
    buckets = by_root.groupBy("parent", "bucket").agg(
        F.min("smallest").alias("smallest"),
        num_outliers.alias("strays"),
        (num_lines > tile_lines).alias("is_crowded"),
        F.when(num_lines > tile_lines, num_lines + outlier_cost)
        .otherwise(num_lines)
        .alias("cost"),
    )
    return buckets.filter("strays > 0")


def _filter_by_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    matched = splittable_join(members, buckets, ["bucket"], "left_semi")
    return matched.select("bucket", "node", "very_rare")
