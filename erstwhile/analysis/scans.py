"""Measure how much data a query actually scans."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


class ScanMetrics(NamedTuple):
    """Counts of files whose footers were read, rows decoded from them, and rows returned."""

    files_opened: int
    rows_read: int
    rows_returned: int


def scan_cost(rows: DataFrame) -> ScanMetrics:
    """Execute a query, discard its result, and sum the metrics of its file scans.

    Pruned partitions are excluded from all metrics. Row groups and pages skipped by Parquet
    statistics or Bloom filters are excluded from ``rows_read``.
    """
    execution = rows.select("*")._jdf.queryExecution()
    rows_returned = execution.toRdd().count()
    scan_metrics = [
        scan.metrics() for scan in _find_file_scans(execution.executedPlan())
    ]
    totals = (
        sum(m.apply(name).value() for m in scan_metrics)
        for name in ("numFiles", "numOutputRows")
    )
    return ScanMetrics(*totals, rows_returned)


def _find_file_scans(plan: JavaObject) -> Iterator[JavaObject]:
    node_type = plan.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield plan
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _find_file_scans(plan.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _find_file_scans(plan.plan())
    else:
        children = plan.children()
        for i in range(children.size()):
            yield from _find_file_scans(children.apply(i))
