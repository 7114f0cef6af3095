"""Test persisted job outputs and the command-line interface."""

import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from erstwhile import Store, TableStore
from erstwhile.cli import main
from erstwhile.jobs.common import INCIDENT_TIME
from erstwhile.jobs.registry import get_all_jobs
from erstwhile.operators import reads
from erstwhile.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    read_versioned,
    schema_of,
)
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import bag

JOBS = get_all_jobs()
SAVING_JOBS = """
    versioned_table_build insert_with_identity insert_explicit_keys update_from_source update_where
    delete_where undelete_rows incident_repair_keep_history incident_repair_erase_history
    retention_enforcement late_change_backfill export_logs restore_full restore_latest replay_logs
    history_from_logs copy_only_backup_drill versioned_backup_restore open_restore_recovery
    dropped_column_recovery online_backup_restore schema_change_restore locate_damaged_rows
    history_reorganize bitemporal_history
""".split()


@pytest.fixture(scope="module")
def outputs(spark, sample_dir, tmp_path_factory):
    """Return the output directory and result rows of each job in `SAVING_JOBS`.

    The jobs run on copies of the input files, which are truncated afterwards.
    """
    root = tmp_path_factory.mktemp("outputs")
    filenames = [f"{name}.parquet" for name in TABLE_SCHEMAS]
    input_copies = [
        shutil.copyfile(Path(sample_dir, filename), root / filename)
        for filename in filenames
    ]

    def run_job(name):
        output_dir = str(root / name)
        return SimpleNamespace(
            folder=output_dir, rows=JOBS[name](spark, str(root), output_dir).collect()
        )

    with ThreadPoolExecutor(6) as pool:
        outputs_by_job = dict(zip(SAVING_JOBS, pool.map(run_job, SAVING_JOBS)))
    for path in input_copies:
        path.write_bytes(b"")
    return outputs_by_job


@pytest.fixture
def run(spark, sample_dir, tmp_path):
    return lambda name, **options: JOBS[name](
        spark, sample_dir, str(tmp_path), **options
    )


def collect_reasons(df):
    return {row.reason for row in df.collect()}


def test_change_feed_merge_publishes_table_and_quarantine(spark, run, tmp_path):
    result_df = run("change_feed_merge")
    store = TableStore(spark, str(tmp_path))
    quarantine_df = store.read("quarantine")
    assert store.release == 1 and store.load().versions().count() == result_df.count()
    assert collect_reasons(quarantine_df) == {
        "no_key",
        "bad_op",
        "null_value",
        "too_long",
        "late",
    }
    assert (
        quarantine_df.count() == quarantine_df.select("change_seq").distinct().count()
    )


@pytest.mark.parametrize(
    "name, wanted",
    [
        ("versioned_table_build", {"no_key", "bad_op", "null_value", "too_long"}),
        ("insert_with_identity", {"null_value"}),
        (
            "insert_explicit_keys",
            {"null_value", "too_long", "key_exists", "repeated_key"},
        ),
        ("update_from_source", {"null_value", "too_long", "repeated_key"}),
        ("export_logs", {"no_key", "bad_op"}),
        ("bitemporal_history", {"no_key", "bad_op"}),
    ],
)
def test_rejected_rows_are_quarantined_with_reasons(spark, outputs, name, wanted):
    assert (
        collect_reasons(Store(spark, outputs[name].folder).read("quarantine")) == wanted
    )


@pytest.mark.parametrize("name", SAVING_JOBS)
def test_job_output_is_readable_without_input_files(spark, outputs, name):
    release_dirs = Path(outputs[name].folder).rglob("releases")
    stores = [Store(spark, str(path.parent)) for path in release_dirs]
    assert stores
    for store in stores:
        for dataset in store.datasets.values():
            assert all(folder.path.startswith(store.path) for folder in dataset.folders)
            dataset.rows.collect()


@pytest.mark.parametrize(
    "name", ["incident_repair_keep_history", "incident_repair_erase_history"]
)
def test_incident_repair_saves_restored_snapshot(spark, outputs, name):
    snapshot = Store(spark, outputs[name].folder).read("snapshot").collect()
    assert len({row.person_id for row in snapshot}) == len(snapshot) > 0
    assert all(row.valid_from < INCIDENT_TIME <= row.valid_to for row in snapshot)


def test_restore_jobs_save_reports(spark, outputs):
    def read_report(job_name, dataset, subdir=""):
        return Store(spark, outputs[job_name].folder + subdir).read(dataset)

    counts = Counter(row.dataset_id for row in outputs["restore_full"].rows)
    assert bag(read_report("restore_full", "row_counts")) == bag(counts.items())
    positions_df = read_report("replay_logs", "positions").select(
        "dataset_id", "restored_seq"
    )
    restored_positions = {
        (row.dataset_id, row.restored_seq) for row in outputs["replay_logs"].rows
    }
    assert restored_positions <= set(bag(positions_df))
    assert read_report("restore_latest", "key_errors").isEmpty()
    assert read_report("copy_only_backup_drill", "errors", "/restored").isEmpty()
    assert read_report("versioned_backup_restore", "errors", "/all_logs").isEmpty()
    broken_chains = [
        bag(read_report(name, "broken_chains"))
        for name in ("history_from_logs", "replay_logs")
    ]
    assert broken_chains[0] == broken_chains[1]


def test_online_restores_record_rejected_steps_and_rollbacks(spark, outputs):
    output_dir = outputs["online_backup_restore"].folder
    first, second = (
        Store(spark, f"{output_dir}/from_{full_backup}")
        for full_backup in ("full1", "full2")
    )
    assert first.notes["refused_steps"] == [["diff", "wrong_base"], ["log2", "gap"]]
    assert second.notes["refused_steps"] == [["log1", "stale"]]
    assert bag(first.read("rolled_back")) == bag(second.read("rolled_back")) != bag([])


def test_restored_tables_use_schema_at_restore_point(spark, outputs):
    expected_types = {
        "full_only": "decimal(10,2)",
        "first_log": "decimal(19,4)",
        "with_diff": None,
    }
    for plan, salary_type in expected_types.items():
        store = TableStore(spark, f"{outputs['schema_change_restore'].folder}/{plan}")
        assert dict(store.load().history.dtypes).get("annual_salary") == salary_type
        assert (
            store.read("errors")
            .filter("problem IN ('row_count', 'checksum')")
            .isEmpty()
        )


def test_history_reorganize_reports_fewer_rows_scanned(spark, outputs):
    scan_metrics = Store(spark, outputs["history_reorganize"].folder).notes["probe"]
    assert (
        scan_metrics["after"]["rows_returned"]
        == scan_metrics["before"]["rows_returned"]
    )
    assert scan_metrics["after"]["rows_read"] < scan_metrics["before"]["rows_read"] / 2


def test_retention_saves_retained_history_with_all_columns(spark, outputs):
    retained_counts = Counter(
        (row.table_id, row.table_name) for row in outputs["retention_enforcement"].rows
    )
    for (table_id, name), count in retained_counts.items():
        history_df = spark.read.parquet(
            f"{outputs['retention_enforcement'].folder}/{table_id}/history"
        )
        assert history_df.count() == count and set(schema_of(name).names) <= set(
            history_df.columns
        )


def test_intake_merge_writes_history_for_updated_rows_only(
    spark, run, sample_dir, tmp_path
):
    updated_df = run("intake_merge").filter("merge_action = 'updated'")
    store = TableStore(spark, str(tmp_path))
    new_history_df = store.load().history.exceptAll(
        read_versioned(spark, sample_dir, "employee").history
    )
    assert bag(new_history_df.select("employee_id")) == bag(
        updated_df.select("employee_id")
    )
    assert {"no_key", "superseded"} <= collect_reasons(store.read("quarantine"))


def test_interrupted_load_resumes_at_next_month(run):
    first = run("change_feed_resumable_load", stop_after=1).collect()
    second = sorted(run("change_feed_resumable_load", stop_after=1).collect())
    assert second[:1] == first and [row.load_month.month for row in second] == [6, 7]


def test_rolling_window_archive_is_idempotent(run):
    first, second = (run("rolling_window_archive").collect() for _ in range(2))
    assert "moved" in {row.placement for row in first} - {
        row.placement for row in second
    }
    assert bag(row[:-1] for row in first) == bag(row[:-1] for row in second)


def test_converted_table_is_backward_compatible_for_readers(
    spark, run, sample_dir, tmp_path
):
    run("plain_table_conversion")
    table = TableStore(spark, str(tmp_path)).load()
    customers_df = read_table(spark, sample_dir, "customer")
    assert reads.current_rows(table).columns == customers_df.columns
    assert bag(reads.as_of(table, "2024-01-01")) == bag(customers_df)


def test_attach_history_saves_only_consistent_tables(spark, run, tmp_path):
    assert dict(run("attach_history").select("table_name", "attached").collect()) == {
        "employee": False,
        "people": True,
    }
    assert TableStore(spark, str(tmp_path / "people")).load().versioned
    assert not (tmp_path / "employee").exists()


def test_repair_periods_leaves_no_violations_and_accounts_for_all_rows(
    spark, run, sample_dir, tmp_path
):
    retained_count = run("repair_periods").count()
    store = TableStore(spark, str(tmp_path))
    dropped_count = sum(row.dropped_rows for row in store.read("quarantine").collect())
    assert (
        retained_count + dropped_count
        == read_table(spark, sample_dir, "employee_history").count()
    )
    assert store.read("violations").isEmpty()


def test_disaster_recovery_drill_records_rejected_steps(spark, run, tmp_path):
    restored_df = run("disaster_recovery_drill")
    metadata = Store(spark, str(tmp_path / "restored")).notes
    assert metadata["refused_steps"] == {
        "full_only": [],
        "all_logs": [["log3", "gap"]],
        "with_diff": [["log1", "stale"], ["log2", "stale"]],
    }
    assert sum(metadata["row_counts"].values()) == restored_df.count()


def test_employee_lifecycle_commits_each_write_and_records_rejected_operations(
    spark, run, tmp_path
):
    run("employee_lifecycle")
    store = TableStore(spark, str(tmp_path))
    assert store.release == 6 and store.load().current.isEmpty()
    assert len(store.notes["refused"]) == 4


def test_each_daily_log_is_independently_readable(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_tables(seed=2))
    manifest_df = JOBS["export_logs"](spark, data_dir, str(tmp_path / "out")).filter(
        "row_count > 0"
    )
    for log in manifest_df.take(4):
        pattern = (
            f"out/logs/*/log_date={log.log_date}/copy_only={str(log.copy_only).lower()}"
        )
        assert (
            spark.read.parquet(str(next(tmp_path.glob(pattern)))).count()
            == log.row_count
        )


def test_jobs_reuse_table_saved_in_data_dir(spark, tmp_path):
    data_dir = write_tables(tmp_path, generate_edge_case_tables(seed=2))
    for day in ("2022-01-01", "2022-01-02"):
        JOBS["update_all"](spark, data_dir, f"{data_dir}/people", at=day)
    periods_df = JOBS["people_as_of"](spark, data_dir, at="2022-01-01 12:00").select(
        "valid_to"
    )
    closed_df = periods_df.filter("valid_to = '2022-01-02 00:00:00.000000'")
    assert closed_df.count() == read_table(spark, data_dir, "people").count()


@pytest.mark.parametrize("as_inbox", [False, True])
def test_multi_file_feed_is_streamed_without_staging(
    spark, sample_dir, tmp_path, as_inbox
):
    changes_df = read_table(spark, sample_dir, "employee_changes")
    inbox_dir = tmp_path / "feed"
    source_dir = inbox_dir if as_inbox else tmp_path / "employee_changes.parquet"
    changes_df.repartition(2).write.parquet(str(source_dir))
    options = (
        {"inbox": str(inbox_dir), "batch_bytes": 1} if as_inbox else {"deliveries": 2}
    )
    job = JOBS["stream_feed_validation"]
    ingested_df = job(
        spark, str(tmp_path), str(tmp_path / "out"), state_partitions=2, **options
    )
    assert ingested_df.count() == changes_df.distinct().count()
    assert Store(spark, str(tmp_path / "out")).notes["last_batch"] == 1
    assert not (tmp_path / "out" / "outbox").exists()
    assert len(list(tmp_path.glob("out/checkpoint/state/0/[0-9]*"))) == 2


def test_cli_passes_typed_options(spark, sample_dir, tmp_path):
    result_path = str(tmp_path / "result")
    options = ["--at", "2020-01-01T02:00+02:00", "--result", result_path]
    assert main(["people_as_of", sample_dir, *options]) == 0
    expected_df = JOBS["people_as_of"](spark, sample_dir, at="2020-01-01")
    assert bag(spark.read.parquet(result_path)) == bag(expected_df)
    assert (
        main(
            ["purge_history", sample_dir, "--everything", "--output-dir", str(tmp_path)]
        )
        == 0
    )
    assert TableStore(spark, str(tmp_path)).load().history.isEmpty()


def test_cli_reports_rejected_operation(spark, sample_dir, capsys):
    assert main(["drop_column", sample_dir, "--column", "employee_id"]) == 1
    assert "cannot drop employee_id" in capsys.readouterr().err
