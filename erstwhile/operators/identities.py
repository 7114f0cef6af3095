"""Remembering the furthest id that a table has ever held, so that none is given out twice."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erstwhile.operators.rows import union_all
from erstwhile.table import VersionedTable


def advance_identity(
    table: VersionedTable, incoming: DataFrame | None = None
) -> VersionedTable:
    """The table with its identity's ``last`` moved past its own ids and the ``incoming`` ones.

    Every operation that brings ids in or removes versions for good calls this. The table's own
    ids are therefore read only once, while ``last`` is still unknown.
    """
    identity = table.spec.identity
    if identity is None:
        return table
    unseen = [] if incoming is None else [incoming]
    if identity.last is None:
        unseen.append(table.versions())
    if not unseen:
        return table
    of_column, furthest = (F.max, max) if identity.step > 0 else (F.min, min)
    ids = union_all(rows.select(identity.column) for rows in unseen)
    found = ids.agg(of_column(identity.column).cast("long")).first()[0]
    known = [value for value in (found, identity.last) if value is not None]
    return table.with_spec(
        identity=replace(identity, last=furthest(known, default=None))
    )
