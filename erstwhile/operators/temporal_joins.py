"""Temporal joins against a table's versions: as-of, lookback, range and period joins.

The two sides must not share any columns except the join keys and, where stated, the period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erstwhile.columns import PERIOD, VALID_FROM, VALID_TO
from erstwhile.functions.periods import has_duration
from erstwhile.functions.time import to_epoch_micros
from erstwhile.operators.joins import overlap_join, salted_join, splittable_join
from erstwhile.operators.ordering import OrderedRows, running_max, total
from erstwhile.operators.rows import distinct_rows, union_all, union_with_label
from erstwhile.sources.workspace import checkpoint, materialize

# Time blocks are 2**n microseconds long; 2**58 spans from 1970 to past the open-end timestamp.
_MAX_BLOCK_LEVEL = 58

# Sort order for equal timestamps: regular versions, then preferred versions, then query rows.
_ORDINARY, _PREFERRED, _QUESTION = 0, 1, 2


def range_join(
    queries_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    range_cols: tuple[str, str],
    condition: Column,
) -> DataFrame:
    """Join each query row to the versions of its key that satisfy ``condition``.

    ``range_cols`` names the two timestamp columns of ``queries_df``. ``condition`` must imply that
    the period overlaps or touches the range between them, as all conditions in
    ``functions.periods`` do, even for reversed bounds and inverted periods.
    """
    query_range = (to_epoch_micros(range_cols[0]), to_epoch_micros(range_cols[1]))
    version_range = (to_epoch_micros(VALID_FROM), to_epoch_micros(VALID_TO))
    return overlap_join(
        queries_df, versions_df, keys, query_range, version_range
    ).filter(condition)


def period_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two versioned DataFrames over their full history.

    Versions match when their keys are equal and their periods overlap. Each output row's period is
    the intersection of the two.
    """
    right_from, right_to = "_other_from", "_other_to"
    joined_df = overlap_join(
        left_df.filter(has_duration()),
        right_df.filter(has_duration()).withColumnsRenamed(
            dict(zip(PERIOD, (right_from, right_to)))
        ),
        keys,
        (to_epoch_micros(VALID_FROM), to_epoch_micros(VALID_TO) - 1),
        (to_epoch_micros(right_from), to_epoch_micros(right_to) - 1),
    )
    overlap = {
        VALID_FROM: F.greatest(VALID_FROM, right_from),
        VALID_TO: F.least(VALID_TO, right_to),
    }
    return joined_df.withColumns(overlap).drop(right_from, right_to)


def as_of_join(
    queries_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    prefer: Column | None = None,
) -> DataFrame:
    """Add a struct ``output_col`` to each query row with its key's version as of ``time_col``.

    The struct is null if no version matches. Overlapping versions are resolved by latest start,
    then by whether ``prefer`` is true, then by latest end, then by greatest remaining values.

    Instead of joining queries to every version, both are sorted into one timeline and the most
    recently started version is forward-filled onto each query. A fallback lookup is needed only if
    that version has ended while an older one is still valid, which requires overlapping periods.
    """
    value_cols = [
        column for column in versions_df.columns if column not in (*keys, *PERIOD)
    ]
    tier = (
        F.lit(_ORDINARY)
        if prefer is None
        else F.when(prefer, _PREFERRED).otherwise(_ORDINARY)
    )
    starts_df = versions_df.filter(has_duration()).select(
        *keys,
        F.col(VALID_FROM).alias("_at"),
        tier.alias("_tier"),
        F.struct(VALID_FROM, tier.alias("_tier"), VALID_TO, *value_cols).alias(
            "_version"
        ),
    )
    query_times_df = queries_df.select(
        *keys, F.col(time_col).alias("_at"), F.lit(_QUESTION).alias("_tier")
    )
    timeline = OrderedRows.grouped(
        union_all([starts_df, query_times_df.dropna()]),
        keys,
        ["_at", "_tier"],
        _starting=F.max("_version"),
    ).before(
        _version=running_max("_starting"), _reach=running_max(f"_starting.{VALID_TO}")
    )

    # Keep queries that have a match, and versions that are still valid when the next one starts.
    is_query = F.col("_tier") == _QUESTION
    is_valid = F.col(f"_version.{VALID_TO}") > F.col("_at")
    candidates_df = timeline.rows.filter(
        is_valid | (is_query & (F.col("_reach") > F.col("_at")))
    )
    candidates_df = checkpoint(candidates_df.select(*keys, "_at", "_tier", "_version"))
    matches_df = union_all(
        [
            candidates_df.filter(is_query & is_valid),
            _best_covering_version(
                candidates_df.filter(is_query & ~is_valid),
                candidates_df.filter(~is_query),
                keys,
            ),
        ]
    ).select(
        *keys,
        F.col("_at").alias(time_col),
        F.col("_version").dropFields("_tier").alias(output_col),
    )
    return salted_join(queries_df, matches_df, [*keys, time_col], "left").select(
        *queries_df.columns, output_col
    )


def lookback_join(
    queries_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    limit: int,
) -> DataFrame:
    """Join each query row to the last ``limit`` distinct versions that started by ``time_col``.

    ``place`` ranks the matches from 1 by latest start, latest end and greatest remaining values.
    Unmatched query rows are kept, with ``place`` set to 0.

    Versions are numbered along a timeline that also contains the queries, so each query can look
    up just the sequence numbers it needs, however many versions its key has.
    """
    value_cols = [
        column for column in versions_df.columns if column not in (*keys, *PERIOD)
    ]
    tiebreak_window = Window.partitionBy(*keys, *PERIOD).orderBy(
        *map(F.desc, value_cols), VALID_TO
    )
    distinct_df = distinct_rows(versions_df.filter(has_duration()))
    ranked_df = distinct_df.withColumn("_rank", F.row_number().over(tiebreak_window))
    ranked_df = ranked_df.filter(F.col("_rank") <= limit).withColumn(
        "_rank", -F.col("_rank")
    )
    query_times_df = (
        queries_df.select(*keys, F.col(time_col).alias(VALID_FROM)).dropna().distinct()
    )
    timeline_df = materialize(
        union_with_label("_is_question", {False: ranked_df, True: query_times_df})
    )
    is_query = F.col("_is_question")
    numbered = OrderedRows.of(
        timeline_df, keys, [VALID_FROM, "_is_question", VALID_TO, "_rank"]
    )
    numbered = checkpoint(numbered.through(_number=total((~is_query).cast("int"))).rows)

    latest_df = numbered.filter(is_query).select(
        *keys, F.col(VALID_FROM).alias(time_col), "_number"
    )
    ranks = F.filter(
        F.lit(list(range(1, limit + 1))), lambda rank: rank <= F.col("_number")
    )
    lookups_df = (
        salted_join(queries_df, latest_df, [*keys, time_col], "left")
        .withColumn("place", F.explode_outer(ranks))
        .withColumn(
            "_wanted", F.struct(*keys, F.expr("_number - place + 1 AS _number"))
        )
    )
    matches_df = numbered.filter(
        ~is_query & (F.struct(*keys, "_number") == F.col("_wanted").outer())
    )
    joined_df = lookups_df.lateralJoin(
        matches_df.select(*value_cols, *PERIOD), how="left"
    ).fillna(0, "place")
    return joined_df.select(*queries_df.columns, "place", *value_cols, *PERIOD)


def _best_covering_version(
    queries_df: DataFrame, versions_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the greatest ``_version`` valid at each key and ``_at`` in ``queries_df``.

    Each period is decomposed into aligned power-of-two time blocks, at most two per level, and each
    block keeps only its highest-ranked version. A timestamp falls in one block per level, so the
    cost is linear however many versions overlap.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(_MAX_BLOCK_LEVEL)))

    def get_block_index(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("_size"))

    # Blocks first_block to last_block lie inside the period. The next level up covers all of them
    # except an unpaired block at either edge.
    first_block = get_block_index(F.col(VALID_FROM) - 1) + 1
    last_block = get_block_index(F.col(VALID_TO)) - 1
    edge_blocks = F.array(
        F.when(first_block.bitwiseAND(1) == 1, first_block),
        F.when(last_block.bitwiseAND(1) == 0, last_block),
    )
    # Start and tier both identify and rank a version, so each block only needs to store one number.
    ranked_df = versions_df.select(
        *keys,
        "_version",
        (to_epoch_micros(f"_version.{VALID_FROM}") * 2 + F.col("_version._tier")).alias(
            "_rank"
        ),
    )
    max_rank = F.max("_rank").alias("_rank")
    blocks_df = (
        ranked_df.withColumns(
            {name: to_epoch_micros(f"_version.{name}") for name in PERIOD}
        )
        .withColumn("_size", levels)
        .filter(first_block <= last_block)
        .withColumn("_block", F.explode(edge_blocks))
        .filter(F.col("_block").isNotNull())
        .groupBy(*keys, "_size", "_block")
        .agg(max_rank)
    )
    probes_df = queries_df.select(*keys, "_at", levels.alias("_size"))
    probes_df = probes_df.withColumn("_block", get_block_index(to_epoch_micros("_at")))
    covering_df = splittable_join(probes_df, blocks_df, [*keys, "_size", "_block"])
    return splittable_join(
        covering_df.groupBy(*keys, "_at").agg(max_rank), ranked_df, [*keys, "_rank"]
    )
