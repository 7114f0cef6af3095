"""Schemas and readers for the jobs' input tables, including the two current/history pairs.

A data folder contains one ``<name>.parquet`` file or folder per table. Schemas are explicit
rather than inferred, so opening a table does not trigger a Spark job. A versioned table saved to
the folder ``<name>`` takes precedence over its pair of files, so jobs can be chained.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from erstwhile.functions.json import string_array_sql
from erstwhile.sources.dataset import Dataset
from erstwhile.sources.files import FileSystem
from erstwhile.sources.layouts import Folder
from erstwhile.sources.table_store import TableStore
from erstwhile.spec import Identity, TableSpec
from erstwhile.table import CURRENT, VersionedTable

_PERIOD_SCHEMA = "valid_from timestamp_ntz, valid_to timestamp_ntz"
_EMPLOYEE_DATA_SCHEMA = """
    employee_name string, job_position string, department string, address string,
    annual_salary decimal(10,2)
"""
_PEOPLE_DATA_SCHEMA = """
    full_name string, preferred_name string, is_permitted_to_logon boolean, logon_name string,
    is_external_logon_provider boolean, hashed_password binary, is_system_user boolean,
    is_employee boolean, is_salesperson boolean, user_preferences string, phone_number string,
    fax_number string, email_address string, photo binary, custom_fields string,
    last_edited_by bigint
"""

TABLE_SCHEMAS = {
    "employee": f"employee_id bigint, {_EMPLOYEE_DATA_SCHEMA}, {_PERIOD_SCHEMA}",
    "employee_history": f"employee_id bigint, {_EMPLOYEE_DATA_SCHEMA}, {_PERIOD_SCHEMA}",
    "employee_changes": f"""
        change_seq bigint, employee_id bigint, op string, changed_at timestamp_ntz,
        received_at timestamp_ntz, txn_id bigint, {_EMPLOYEE_DATA_SCHEMA}
    """,
    "employee_intake": f"""
        intake_id bigint, employee_id bigint, {_EMPLOYEE_DATA_SCHEMA}, submitted_text string
    """,
    "audit_requests": """
        request_id bigint, employee_id bigint, period_form string, lower_at timestamp_ntz,
        upper_at timestamp_ntz
    """,
    "people": f"person_id bigint, {_PEOPLE_DATA_SCHEMA}, {_PERIOD_SCHEMA}",
    "people_archive": f"person_id bigint, {_PEOPLE_DATA_SCHEMA}, {_PERIOD_SCHEMA}",
    "backup_sets": """
        backup_id bigint, dataset_id bigint, kind string, copy_only boolean, from_seq bigint,
        to_seq bigint, base_id bigint, taken_at timestamp_ntz
    """,
    "backup_files": """
        file_id bigint, backup_id bigint, file_path string, is_compressed boolean,
        file_bytes bigint, row_count bigint, checksum bigint
    """,
    "backup_rows": """
        record_id bigint, backup_id bigint, file_id bigint, seq bigint, logged_at timestamp_ntz,
        txn_id bigint, op string, row_key string, payload string
    """,
    "restore_steps": "plan_id bigint, step_no int, backup_id bigint, with_recovery boolean",
    "table_catalog": """
        table_id bigint, database_name string, table_schema string, table_name string,
        temporal_type int, history_table_id bigint, retention_period int, retention_unit string,
        retention_enabled boolean
    """,
    "customer": """
        c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string
    """,
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string
    """,
}

EMPLOYEE_SPEC = TableSpec(
    key=("employee_id",),
    precision=3,
    not_null=(
        "employee_name",
        "job_position",
        "department",
        "address",
        "annual_salary",
    ),
    max_length={
        "employee_name": 100,
        "job_position": 100,
        "department": 100,
        "address": 1024,
    },
    identity=Identity("employee_id"),
)
PEOPLE_SPEC = TableSpec(key=("person_id",))

# SQL expressions for the computed columns of the people table.
PEOPLE_COMPUTED = {
    "search_name": "concat(coalesce(preferred_name, ''), ' ', coalesce(full_name, ''))",
    "other_languages": f"array_join({string_array_sql('custom_fields', 'other_languages')}, ',')",
}

# Maps each versioned table to its history table and spec.
VERSIONED_PAIRS = {
    "employee": ("employee_history", EMPLOYEE_SPEC),
    "people": ("people_archive", PEOPLE_SPEC),
}


@cache
def schema_of(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def read_versioned(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """Read ``employee`` or ``people`` and its history in place, without validating periods."""
    store = TableStore(spark, f"{data_dir}/{name}")
    if CURRENT in store.datasets:
        return store.load()
    history_name, spec = VERSIONED_PAIRS[name]
    root = FileSystem(spark, data_dir).root
    current, history = (
        Dataset(spark, schema_of(table_name), (Folder(table_path(root, table_name)),))
        for table_name in (name, history_name)
    )
    return VersionedTable(spec, current, history)


def read_pair_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> VersionedTable:
    """Read a current/history pair with versioning off. The inferred schemas must match."""
    history_name, spec = VERSIONED_PAIRS[name]
    current, history = (
        Dataset.of(spark.read.parquet(table_path(data_dir, table_name)))
        for table_name in (name, history_name)
    )
    return VersionedTable(spec, current, history, versioned=False)
