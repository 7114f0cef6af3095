"""Test repairing stored table copies and rebuilding full backups, using synthetic corruption."""

import zlib

import pytest
from pyspark.sql import functions as F

from erstwhile import TableStore
from erstwhile.backups.damage import rebuild_full_backups
from erstwhile.backups.mending import repair_copy
from erstwhile.errors import SchemaError
from erstwhile.jobs.backups.audits import mend_table_copy
from erstwhile.operators.evolution import drop_column
from erstwhile.operators.versioning import attach_history
from tests.support import bag, make_df, item_table, parts

CURRENT = [(key, "now", 1200) for key in range(200)]
HISTORY = [
    (key, None, end - 400, end) for key in range(200) for end in (400, 800, 1200)
]


def create_store(spark, current, history):
    store = TableStore(spark)
    store.save(item_table(spark, current, history, buckets=8))
    return store


def test_repair_rewrites_only_affected_bucket_and_year_partitions(spark):
    source = create_store(spark, CURRENT, [*HISTORY, HISTORY[5]])
    replica = create_store(
        spark, [(0, "garbled", 1200), *CURRENT[2:]], [*HISTORY[1:], HISTORY[1]]
    )
    repairs_df = mend_table_copy(spark, source.path, replica.path)
    assert bag(repairs_df.select("id", "name", "is_current", "copies_added")) == bag(
        [(0, "garbled", True, -1), (0, "now", True, 1), (1, "now", True, 1)]
        + [(0, None, False, 1), (0, None, False, -1), (1, None, False, 1)]
    )
    repaired = TableStore(spark, replica.path)
    assert parts(repaired.load()) == parts(source.load())
    for name, unchanged_count in (("current", 7), ("history", 2)):
        before, after = (
            set(store.dataset(name).partitions()) for store in (replica, repaired)
        )
        assert (len(before - after), len(before & after)) == (1, unchanged_count)

    assert mend_table_copy(spark, source.path, replica.path).isEmpty()
    reloaded = TableStore(spark, replica.path)
    assert reloaded.dataset("history").folders == repaired.dataset("history").folders


def test_repair_copy_populates_or_empties_table_with_map_column(strained_spark):
    def add_tags_column(table):
        tags = F.create_map(F.lit("name"), "name")
        dfs = (df.withColumn("tags", tags) for df in (table.current, table.history))
        return attach_history(*dfs, table.spec, check=False)

    populated = add_tags_column(
        item_table(strained_spark, CURRENT[:2], HISTORY[:3] * 20)
    )
    empty = add_tags_column(item_table(strained_spark))
    assert parts(repair_copy(populated, empty).table) == parts(populated)
    assert parts(repair_copy(empty, populated).table) == ([], [])
    with pytest.raises(SchemaError):
        repair_copy(populated, drop_column(populated, "tags"))


def test_full_backups_are_rebuilt_only_when_recorded_stats_match(spark):
    checksum = zlib.crc32(b"I|a|new") + zlib.crc32(b"I|b|<null>")
    recorded_stats = {
        10: (2, checksum),
        20: (2, None),
        30: (2, checksum + 1),
        40: (3, None),
        50: (2, checksum),
    }
    manifest, files, records = [], [], []
    for base_id, stats in recorded_stats.items():
        log_id, full_id = base_id + 1, base_id + 2
        manifest += [(base_id, base_id, "full", 1, 1), (full_id, base_id, "full", 8, 8)]
        manifest += [(log_id, base_id, "log", 1, 9)] if base_id != 50 else []
        files += [(base_id, 2, None), (log_id, 3, None), (full_id, *stats)]
        records += [
            (base_id, 1, None, "I", "a", "old"),
            (base_id, 1, None, "I", "b", None),
        ]
        records += [(log_id, 2, 1, "U", "a", "new"), (log_id, 3, 2, "D", "b", None)]
        records += [
            (log_id, 4, 1, "C", None, None),
            (full_id, 8, None, "I", "a", "new"),
        ]
    manifest_schema = (
        "backup_id long, dataset_id long, kind string, from_seq long, to_seq long"
    )
    record_schema = "backup_id long, seq long, txn_id long, op string, row_key string, payload string"
    file_id_expr = "backup_id AS file_id"
    rebuilt = rebuild_full_backups(
        make_df(spark, manifest, manifest_schema).withColumn("copy_only", F.lit(False)),
        make_df(
            spark, files, "backup_id long, row_count long, checksum long"
        ).selectExpr("*", file_id_expr),
        make_df(spark, records, record_schema).selectExpr(
            "*", file_id_expr, "seq AS record_id"
        ),
    )
    expected_verdicts = [
        "proven",
        "count_agrees",
        "contradicted",
        "contradicted",
        "unverifiable",
    ]
    assert [
        row.verdict for row in rebuilt.verdicts.orderBy("backup_id").collect()
    ] == expected_verdicts
    expected_rows = [
        (full_id, "I", *row)
        for full_id in (12, 22)
        for row in (("a", "new"), ("b", None))
    ]
    assert bag(rebuilt.rows) == bag(expected_rows)
