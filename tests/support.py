"""Test helpers for building small tables and comparing rows."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erstwhile import TableSpec
from erstwhile.operators.hot_keys import SLICE_ROWS_SETTING
from erstwhile.operators.joins import PLAIN_JOIN_ROWS_SETTING
from erstwhile.operators.versioning import attach_history

OPEN_END = datetime.max
OPEN_END_MILLIS = datetime.max.replace(microsecond=999_000)

STRESS_SETTINGS = {
    SLICE_ROWS_SETTING: "4",
    PLAIN_JOIN_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}

ITEM_SCHEMA = "id bigint, name string"
ITEM_VERSION_SCHEMA = f"{ITEM_SCHEMA}, valid_from timestamp_ntz, valid_to timestamp_ntz"
ITEM_CHANGE_SCHEMA = (
    f"change_seq bigint, op string, changed_at timestamp_ntz, {ITEM_SCHEMA}"
)


def session_with_settings(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def day(number):
    """Return midnight on the given day of January 2020, rolling over into other months as needed."""
    return datetime(2020, 1, 1) + timedelta(days=number - 1)


def arrow_table(rows, schema_ddl):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(arrow_table(rows, schema_ddl), schema_ddl)


def item_table(spark, current=(), history=(), **spec_options):
    """Build a versioned item table without validation.

    Current rows are ``(id, name, start_day)``; history rows are ``(id, name, start_day, end_day)``.
    """
    current_rows = [(key, name, day(start), OPEN_END) for key, name, start in current]
    history_rows = [
        (key, name, day(start), day(end)) for key, name, start, end in history
    ]
    dfs = (
        make_df(spark, rows, ITEM_VERSION_SCHEMA)
        for rows in (current_rows, history_rows)
    )
    return attach_history(*dfs, TableSpec(key=("id",), **spec_options), check=False)


def item_changes(spark, changes):
    """Build a change feed from ``(change_seq, op, day, id, name)`` tuples with no arrival delay."""
    rows = [
        (seq, op, day(change_day), key, name)
        for seq, op, change_day, key, name in changes
    ]
    feed = make_df(spark, rows, ITEM_CHANGE_SCHEMA)
    return feed.withColumn("received_at", feed.changed_at)


def bag(rows):
    """Return the rows of a DataFrame or list as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def parts(table):
    """Return an item table's sorted current and history rows in ``item_table`` input format."""

    def to_day_number(timestamp):
        return (timestamp - day(0)) / timedelta(days=1)

    rows = table.versions().collect()
    assert all(row.valid_to.year == 9999 for row in rows if row.is_current)
    current = [
        (r.id, r.name, to_day_number(r.valid_from)) for r in rows if r.is_current
    ]
    history = [
        (r.id, r.name, to_day_number(r.valid_from), to_day_number(r.valid_to))
        for r in rows
        if not r.is_current
    ]
    return tuple(
        sorted(part, key=lambda row: (row[0], row[2:])) for part in (current, history)
    )


def corrupt_data_files(directory):
    """Overwrite the Parquet files with invalid bytes so that any attempt to read them fails."""
    files = list(Path(directory).rglob("*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"garbled")


def executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def final_plan(rows):
    """Execute ``rows`` and return the final physical plan after adaptive query execution."""
    rows.collect()
    return executed_plan(rows).split("== Initial Plan ==")[0]
