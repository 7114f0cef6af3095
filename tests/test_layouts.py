"""Test how current-row bucketing, history clustering and Bloom filters affect reads and writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from erstwhile import TableSpec, TableStore
from erstwhile.analysis.scans import scan_cost
from erstwhile.errors import ConstraintError, SchemaError
from erstwhile.functions.time import shift_timestamp
from erstwhile.operators import feed, reads, writes
from erstwhile.operators.clustering import cluster_rows
from erstwhile.operators.versioning import attach_history
from erstwhile.operators.views import register_views
from erstwhile.sources.workspace import checkpoint
from erstwhile.streaming.versioning import VersioningSink, seed_table
from tests.support import (
    ITEM_SCHEMA,
    bag,
    day,
    make_df,
    corrupt_data_files,
    item_changes,
    item_table,
    parts,
)

CURRENT = [(key, "old", 1) for key in range(80)]
KEYS, VERSIONS = 4_000, 12


def id_equals_seven():
    return F.col("id") == 7


def make_single_key_df(table, key=7):
    return make_df(table.spark, [(key, "new")], ITEM_SCHEMA.replace("bigint", "int"))


SINGLE_KEY_WRITES = {
    "update_where": lambda table: writes.update_where(
        table, {"name": "new"}, id_equals_seven(), day(2)
    ),
    "update_from": lambda table: writes.update_from(
        table, make_single_key_df(table), ["name"], day(2)
    ),
    "delete_where": lambda table: writes.delete_where(table, id_equals_seven(), day(2)),
    "merge": lambda table: writes.merge(table, make_single_key_df(table), day(2))[0],
    "insert": lambda table: writes.insert(
        table, make_single_key_df(table, 700), day(2)
    ),
    "feed": lambda table: feed.apply_changes(
        table, item_changes(table.spark, [(1, "U", 2, 7, "new")])
    )[0],
}


def bucket_names(paths):
    return {Path(path).parent.name for path in paths}


@pytest.mark.parametrize("name", SINGLE_KEY_WRITES)
def test_single_key_write_rewrites_one_bucket_and_matches_unbucketed_result(
    spark, name
):
    store = TableStore(spark)
    write = SINGLE_KEY_WRITES[name]
    before = store.save(item_table(spark, CURRENT, buckets=8))
    after = store.save(write(before))
    old_files, new_files = (
        set(table.current.inputFiles()) for table in (before, after)
    )
    assert (
        len(bucket_names(old_files)) == 8
        and len(bucket_names(old_files ^ new_files)) == 1
    )
    assert parts(TableStore(spark, store.path).load()) == parts(
        write(item_table(spark, CURRENT))
    )


def test_micro_batch_reads_and_writes_only_affected_buckets(spark, tmp_path):
    table = item_table(
        spark, CURRENT, [(key, "gone", 0, 1) for key in range(80, 160)], buckets=8
    )
    store = seed_table(TableStore(spark, str(tmp_path)), table)
    target_file = (
        store.load()
        .current.filter(id_equals_seven())
        .select("_metadata.file_path")
        .first()[0]
    )
    for bucket_dir in tmp_path.glob("*/*/key_bucket=*"):
        if bucket_dir.name != Path(target_file).parent.name:
            corrupt_data_files(bucket_dir)
    changes = [
        (1, "U", 2, 7, "new"),
        (2, "D", 4, 7, None),
        (3, "I", 3, 7, "before the delete"),
    ]
    for batch_id, change in enumerate(changes):
        VersioningSink(store).process_batch(item_changes(spark, [change]), batch_id)
    assert bag(store.load().history.filter(id_equals_seven()).select("name")) == bag(
        [("old",), ("new",)]
    )
    assert bag(store.read("rejects").select("change_seq", "reason")) == bag(
        [(3, "late")]
    )
    assert len(bucket_names(store.read("deletions").inputFiles())) == 8
    assert len(bucket_names(store.load().current.inputFiles())) == 8


def test_bucketed_table_enforces_unique_key_and_supports_rebucketing(spark):
    store = TableStore(spark)
    table = store.save(item_table(spark, CURRENT, buckets=8))
    with pytest.raises(ConstraintError):
        writes.insert(table, make_single_key_df(table), day(2))
    table = store.save(SINGLE_KEY_WRITES["merge"](table.with_spec(buckets=3)))
    assert len(bucket_names(table.current.inputFiles())) == 3
    assert table.current.count() == len(CURRENT) and table.history.count() == 1


@pytest.fixture(scope="module")
def large(spark):
    """Build a table with even-numbered keys and one version per key every 100 days.

    The history is unclustered: each file spans the full key and time ranges.
    """
    day_offset = F.expr(f"id div {KEYS} * 100 + pmod(hash(id % {KEYS}), 100)").cast(
        "int"
    )
    history_df = spark.range(KEYS * VERSIONS).select(
        (F.col("id") % KEYS * 2).alias("id"),
        shift_timestamp(day(1), day_offset, "DAY").alias("valid_from"),
        shift_timestamp(day(101), day_offset, "DAY").alias("valid_to"),
    )
    history_df = checkpoint(history_df.repartition(8, "id"))
    return attach_history(
        history_df.limit(0), history_df, TableSpec(key=("id",)), check=False
    )


@pytest.fixture(scope="module")
def reorganized(spark, large):
    store = TableStore(spark)
    store.save(store.reorganized(large))
    return TableStore(spark, store.path).load()


@pytest.mark.parametrize(
    "read, bounds",
    [
        (reads.as_of, [50]),
        (reads.as_of, [1250]),
        (reads.just_before, [50]),
        (reads.between, [20, 60]),
        (reads.from_to, [20, 60]),
        (reads.contained_in, [1150, 2000]),
    ],
)
def test_temporal_reads_skip_most_of_clustered_history(
    large, reorganized, read, bounds
):
    result_df = read(reorganized, *map(day, bounds))
    assert bag(result_df) == bag(read(large, *map(day, bounds))) != bag([])
    assert scan_cost(result_df).rows_read <= KEYS * VERSIONS / 6


def test_sql_period_functions_skip_data_by_period_start(spark, large, reorganized):
    register_views(reorganized, "blocks")
    result_df = spark.sql("SELECT * FROM blocks_as_of(:at)", {"at": str(day(50))})
    assert bag(result_df) == bag(reads.as_of(large, day(50)))
    assert scan_cost(result_df).rows_read <= KEYS * VERSIONS / 6


def test_bloom_filters_skip_most_row_groups_for_key_lookups(spark, large):
    def save_table(key_filters):
        subset = large.with_history(large.history.filter("valid_from < '2020-03-01'"))
        return TableStore(spark).save(subset.with_spec(key_filters=key_filters))

    keys = [2_002, 5_004]
    tables = [save_table(False), save_table(True)]
    audit_trails = (
        reads.all_versions(t).filter(reads.key_filter(t, [*keys, 3_333]))
        for t in tables
    )
    baseline_cost, bloom_cost = map(scan_cost, audit_trails)
    assert (
        baseline_cost.rows_read == tables[0].history.count() > 3 * bloom_cost.rows_read
    )
    keys_df = make_df(spark, [(key,) for key in keys], "id bigint")
    assert bag(reads.audit_trail(large, keys)) == bag(reads.audit_trail(large, keys_df))
    assert bloom_cost.rows_returned == baseline_cost.rows_returned


def test_key_filter_matches_all_columns_of_composite_key(spark):
    table = item_table(spark, [(1, "a", 1), (1, "b", 1), (2, "b", 1)]).with_spec(
        key=("id", "name")
    )
    predicate = reads.key_filter(table, [(1, "a"), (2, "b"), (None, "b")])
    assert bag(table.current.filter(predicate).select("id", "name")) == bag(
        [(1, "a"), (2, "b")]
    )
    assert table.current.filter(reads.key_filter(table, [])).isEmpty()


def test_cluster_rows_balances_blocks_despite_hot_key_and_nulls(spark):
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN concat('clé-', id) END"
    )
    df = spark.range(6_400).select(key.alias("key"), F.lit(1.5).alias("same"), "id")
    block_sizes_df = cluster_rows(df, df.columns).groupBy("block_no").count()
    assert bag(block_sizes_df) == bag((block, 100) for block in range(64))
    assert cluster_rows(df.limit(0), df.columns).isEmpty()
    assert cluster_rows(df.limit(3), df.columns).count() == 3
    with pytest.raises(SchemaError, match="power of two"):
        cluster_rows(df, df.columns, blocks=48)


def test_save_rejects_reserved_column_name(spark, large):
    conflicting_df = large.history.withColumn("end_date", F.lit("theirs"))
    with pytest.raises(SchemaError, match="end_date"):
        TableStore(spark).save(
            attach_history(
                conflicting_df.limit(0), conflicting_df, large.spec, check=False
            )
        )
