"""Jobs that restore datasets from the backup store.

Each restore publishes its result as the ``rows`` dataset, along with any reports, and returns
those rows. Publishing is atomic, so an interrupted restore is never visible and can be rerun.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erstwhile.backups import history, restores
from erstwhile.backups.fingerprints import key_errors
from erstwhile.columns import IS_CURRENT
from erstwhile.jobs.common import read_backup_store, list_versions
from erstwhile.jobs.registry import job
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.store import Store
from erstwhile.sources.table_store import TableStore
from erstwhile.sources.tables import read_table
from erstwhile.sources.workspace import materialize
from erstwhile.spec import TableSpec
from erstwhile.table import VersionedTable

ROWS = "rows"


@job
def restore_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore each dataset from its latest full backup only, and write ``row_counts``."""
    store = Store(spark, output_dir)
    restored = store.write(
        ROWS, restores.restore_full_backups(*read_backup_store(spark, data_dir))
    )
    row_counts = restored.rows.groupBy("dataset_id").agg(
        F.count("*").alias("row_count")
    )
    return _publish(store, restored, row_counts=row_counts)


@job
def restore_diff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore each dataset from a differential and its base, and report ``diffs_without_base``."""
    rows, orphaned_diffs = restores.restore_diff_backups(
        *read_backup_store(spark, data_dir)
    )
    return _publish(Store(spark, output_dir), rows, diffs_without_base=orphaned_diffs)


@job
def restore_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore each dataset to its latest recovery point, keeping only committed transactions.

    Datasets with no full backup or with a log gap are reported in ``broken_chains``. Primary key
    violations in the written rows are reported in ``key_errors``.
    """
    store = Store(spark, output_dir)
    rows, chain_status = restores.recover_latest(*read_backup_store(spark, data_dir))
    restored = store.write(ROWS, rows)
    errors = key_errors(restored.rows, ["dataset_id", "row_key"])
    return _publish(
        store,
        restored,
        broken_chains=_filter_broken_chains(chain_status),
        key_errors=errors,
    )


@job
def restore_point_in_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: datetime = datetime(2021, 10, 20, 12),
) -> DataFrame:
    """Restore each dataset to a point in time, keeping transactions committed by ``target``."""
    rows = restores.recover_to_point_in_time(
        *read_backup_store(spark, data_dir), target
    )
    return _publish(Store(spark, output_dir), rows)


@job
def replay_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all logs onto each dataset's oldest full backup, keeping uncommitted transactions.

    The log position each dataset reached is written to ``positions``. Replays stopped by a log gap
    are reported in ``broken_chains``.
    """
    rows, chain_status = restores.replay_without_recovery(
        *read_backup_store(spark, data_dir)
    )
    return _publish(
        Store(spark, output_dir),
        rows,
        positions=chain_status,
        broken_chains=_filter_broken_chains(chain_status),
    )


@job
def restore_plans_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each stored restore plan, skipping rejected steps and listing them in ``refused_steps``."""
    plans = read_table(spark, data_dir, "restore_steps")
    rows, rejected_steps = restores.run_restore_plans(
        plans, *read_backup_store(spark, data_dir)
    )
    return _publish(Store(spark, output_dir), rows, refused_steps=rejected_steps)


@job
def history_from_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a versioned table from the logs, with every committed write and its transaction.

    Datasets with no full backup or with a log gap are reported in ``broken_chains``. Returns all
    row versions.
    """
    versions, chain_status = history.history_from_logs(
        *read_backup_store(spark, data_dir)
    )
    spec = TableSpec(key=("dataset_id", "row_key"))
    table = VersionedTable.empty(spark, versions.drop(IS_CURRENT).schema, spec)
    table = table.with_versions(materialize(versions))
    return list_versions(
        TableStore(spark, output_dir).save(
            table, broken_chains=_filter_broken_chains(chain_status)
        )
    )


def _filter_broken_chains(chain_status: DataFrame) -> DataFrame:
    return chain_status.filter(F.col("problem").isNotNull())


def _publish(
    store: Store, rows: DataFrame | Dataset, **reports: DataFrame
) -> DataFrame:
    store.publish({ROWS: rows, **reports})
    return store.read(ROWS)
