"""Brute-force checks for jobs whose expected output cannot be expressed in SQL.

Each check takes the job's output rows and ``sql``, which runs a DuckDB query on its input tables.
"""

import math
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import groupby

from erstwhile.functions.time import utc_now
from tests.support import OPEN_END, bag

VALID_CHANGES_SQL = """(
    SELECT DISTINCT * FROM employee_changes WHERE employee_id NOTNULL AND op IN ('I', 'U', 'D')
)"""
ALL_VERSIONS_SQL = "(SELECT *, true AS live FROM employee UNION ALL SELECT *, false FROM employee_history)"


def _to_text(value):
    if isinstance(value, datetime):
        return value.isoformat(" ", "microseconds")
    return "<null>" if value is None else str(value)


def _checksum(rows):
    return sum(zlib.crc32("|".join(map(_to_text, row)).encode()) for row in rows)


def _group_rows(rows):
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return groups


def area_under_curve(scores, labels):
    """Return ROC AUC: the probability that a positive outscores a negative; ties count as half."""
    concordant, negatives = 0, 0
    for _, tied in groupby(sorted(zip(scores, labels)), key=lambda pair: pair[0]):
        counts = Counter(label for _, label in tied)
        concordant += counts[True] * (negatives + counts[False] / 2)
        negatives += counts[False]
    return concordant / (negatives * (len(labels) - negatives))


def add_period_now(rows, sql):
    assert bag(row[:-2] for row in rows) == bag(sql("FROM orders"))
    periods = {row[-2:] for row in rows}
    assert len(periods) <= 1
    for start, end in periods:
        assert (
            timedelta()
            <= utc_now() - datetime.fromisoformat(start)
            < timedelta(minutes=50)
        )
        assert start.endswith("000") and end == "9999-12-31 23:59:59.999000"


def approx_diff_size(rows, sql):
    keys_by_day = _group_rows(
        sql(f"SELECT received_at::DATE, employee_id FROM {VALID_CHANGES_SQL}")
    )
    assert bag(row[:2] for row in rows) == bag(
        (day, len(keys)) for day, keys in keys_by_day.items()
    )
    for day, _, day_estimate, mtd_estimate in rows:
        mtd_keys = {
            key
            for d in keys_by_day
            if day.replace(day=1) <= d <= day
            for key in keys_by_day[d]
        }
        for estimate, exact in (
            (day_estimate, len(set(keys_by_day[day]))),
            (mtd_estimate, len(mtd_keys)),
        ):
            assert abs(estimate - exact) <= max(3, 0.05 * exact)


def approx_hot_keys(rows, sql):
    counts = bag(sql("""
            SELECT date_trunc('month', received_at)::DATE, employee_id
            FROM employee_changes WHERE employee_id NOTNULL
        """))
    totals = Counter(month for month, _ in counts.elements())
    hot_keys = {
        pair for pair, count in counts.items() if count >= 0.002 * totals[pair[0]]
    }
    assert hot_keys <= {row[:2] for row in rows}
    for month, key, estimate, month_rows in rows:
        assert month_rows == totals[month]
        assert (
            abs(estimate - counts[month, key])
            <= 0.001 * month_rows
            <= counts[month, key]
        )


def approx_version_lifetimes(rows, sql):
    lifetimes = dict(sql("""
            SELECT department, list_sort(list(epoch_us(valid_to) - epoch_us(valid_from)))
            FROM employee_history WHERE valid_from < valid_to AND year(valid_to) < 9999 GROUP BY ALL
        """))
    assert bag(row[:2] for row in rows) == bag(
        (d, len(spans)) for d, spans in lifetimes.items()
    )
    for department, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in lifetimes[department][max(min_rank - 1, 0) : max_rank]


def bulk_uuid_load(rows, sql):
    row_numbers = range(1, len(sql("SELECT 1 FROM employee_changes")) + 1)
    assert bag(row[:2] for row in rows) == bag(
        (load, n) for load in (1, 2, 3) for n in row_numbers
    )
    assert len({row.row_key for row in rows}) == len(rows)
    assert all(
        re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", r.row_key)
        for r in rows
    )


def change_risk_model(rows, sql):
    expected = sql(f"""
        SELECT employee_id,
            count(*) FILTER (NOT live AND valid_to > k - INTERVAL 365 DAY AND valid_to <= k),
            bool_or(NOT live AND valid_to > k AND valid_to <= k + INTERVAL 90 DAY)
        FROM {ALL_VERSIONS_SQL}, (SELECT TIMESTAMP '2021-02-02' AS k)
        GROUP BY employee_id HAVING bool_or(valid_from <= k AND k < valid_to)
    """)
    assert bag(row[:3] for row in rows) == bag(expected)
    assert all(0 <= row.risk <= 1 for row in rows)
    labels = [row.did_change for row in rows]
    if min(labels.count(True), labels.count(False)) >= 100:
        baseline_auc = area_under_curve([row.recent_changes for row in rows], labels)
        assert (
            area_under_curve([row.risk for row in rows], labels) >= baseline_auc - 0.03
        )


def export_full(rows, sql):
    tables = {name: sql(f"FROM {name}") for name in ("employee", "employee_history")}
    assert bag(rows) == bag(
        (export_number, name, export_number == 2, len(table), _checksum(table), 1)
        for name, table in tables.items()
        for export_number in (1, 2)
    )


def history_from_full_backups(rows, sql):
    snapshots = defaultdict(dict)
    rows_query = (
        "SELECT backup_id, row_key, payload FROM backup_rows WHERE row_key NOTNULL"
    )
    for backup_id, key, payload in sql(f"{rows_query} ORDER BY record_id"):
        snapshots[backup_id][key] = [payload]
    backups_query = (
        "SELECT dataset_id, backup_id, taken_at FROM backup_sets WHERE kind = 'full'"
    )
    expected = []
    for dataset_id, full_backups in _group_rows(
        sql(f"{backups_query} ORDER BY to_seq")
    ).items():
        for key in {
            key for backup_id, _ in full_backups for key in snapshots[backup_id]
        }:
            states = [
                (snapshots[backup_id].get(key), backup_id, taken_at)
                for backup_id, taken_at in full_backups
            ]
            versions = [
                next(run) for _, run in groupby(states, key=lambda state: state[0])
            ]
            end_times = [taken_at for _, _, taken_at in versions[1:]] + [OPEN_END]
            expected += [
                (dataset_id, key, backup_id, entry[0], _to_text(start), _to_text(end))
                for (entry, backup_id, start), end in zip(versions, end_times)
                if entry
            ]
    assert bag(rows) == bag(expected)


def history_sample(rows, sql):
    versions = [
        (*r[:-3], _to_text(r[-3]), _to_text(r[-2]), r[-1])
        for r in sql(f"FROM {ALL_VERSIONS_SQL}")
    ]
    sampled_keys = {row.employee_id for row in rows}
    key_count = len({row[0] for row in versions})
    assert abs(len(sampled_keys) - 0.1 * key_count) <= 1.2 * math.sqrt(key_count) + 1
    assert bag(rows) == bag(row for row in versions if row[0] in sampled_keys)


def shortest_restore_chain(rows, sql):
    intact_backups = _group_rows(sql("""
            SELECT dataset_id, backup_id, kind, from_seq, to_seq, base_id
            FROM backup_sets JOIN backup_files USING (backup_id)
            LEFT JOIN (SELECT file_id, count(*) AS n FROM backup_rows GROUP BY ALL) USING (file_id)
            GROUP BY ALL HAVING bool_and(row_count = coalesce(n, 0))
        """))

    def can_restore_after(previous, backup):
        _, kind, from_seq, to_seq, base_id = backup
        if previous is None:
            return kind == "full"
        if kind == "diff":
            return previous[:2] == (base_id, "full")
        return kind == "log" and from_seq <= previous[3] < to_seq

    assert bag(row[:1] for row in rows) == bag(
        sql("SELECT DISTINCT dataset_id FROM backup_sets")
    )
    for dataset_id, reachable_seq, count, backup_ids in rows:
        backups, chain_lengths, frontier, depth = (
            intact_backups[dataset_id],
            {},
            [None],
            0,
        )
        while frontier:
            depth += 1
            unvisited = [backup for backup in backups if backup not in chain_lengths]
            frontier = [
                b
                for b in unvisited
                if any(can_restore_after(previous, b) for previous in frontier)
            ]
            chain_lengths |= dict.fromkeys(frontier, depth)
        if not chain_lengths:
            assert (reachable_seq, count, backup_ids) == (None, 0, None)
            continue
        assert (reachable_seq, -count) == max(
            (backup[3], -n) for backup, n in chain_lengths.items()
        )
        chain = [
            {b[0]: b for b in backups}[int(backup_id)]
            for backup_id in backup_ids.split(",")
        ]
        assert (len(chain), chain[-1][3]) == (count, reachable_seq)
        assert all(map(can_restore_after, [None, *chain], chain))


def storage_report(rows, sql):
    assert bag(row[:3] for row in rows) == bag(sql("""
            SELECT 'employee', 'all', count(*) FROM employee UNION ALL
            SELECT 'employee_history', strftime(valid_to, '%Y-%m'), count(*)
            FROM employee_history GROUP BY ALL
        """))
    for row in rows:
        if row.row_count:
            assert (
                row.file_count > 0
                and row.stored_bytes > 0
                and row.compression_name == "zstd"
            )


def suspicious_transactions(rows, sql):
    expected = sql(f"""
        SELECT txn_id, min(changed_at), count(DISTINCT employee_id), count(*) FILTER (op = 'D')
        FROM {VALID_CHANGES_SQL} GROUP BY txn_id, if(txn_id ISNULL, changed_at, NULL)
    """)
    ranked = sorted(rows)
    assert [row.place for row in ranked] == list(range(1, len(expected) + 1))
    assert [row.score for row in ranked] == sorted(
        (row.score for row in rows), reverse=True
    )
    assert bag(row[1:5] for row in rows) == bag(expected)
    employee_count = len(sql("SELECT 1 FROM employee"))
    bulk_txn_ids = {
        txn_id
        for txn_id, _, key_count, _ in expected
        if key_count > max(20, employee_count / 5)
    }
    assert bulk_txn_ids <= {row.txn_id for row in ranked[:5]}


def verify_backups(rows, sql):
    problems = Counter()
    rows_by_file = _group_rows(
        sql("SELECT file_id, op, row_key, payload FROM backup_rows")
    )
    for file_id, backup_id, count, checksum in sql(
        "SELECT file_id, backup_id, row_count, checksum FROM backup_files"
    ):
        problems[backup_id, "row_count"] += count != len(rows_by_file[file_id])
        problems[backup_id, "checksum"] += checksum not in (
            None,
            _checksum(rows_by_file[file_id]),
        )
    keys = sql("""
        SELECT backup_id, row_key FROM backup_rows JOIN backup_sets USING (backup_id)
        WHERE kind IN ('full', 'diff')
    """)
    for (backup_id, key), count in bag(keys).items():
        problems[backup_id, "null_key"] += count if key is None else 0
        problems[backup_id, "repeated_key"] += key is not None and count > 1
    assert bag(rows) == bag(
        (*problem, count) for problem, count in problems.items() if count
    )


def _find_damaged_fulls(sql):
    """Yield (dataset ID, backup ID, base ID, expected rows, actual records) per damaged full backup.

    The base ID and expected rows are None if no intact full backup and log chain can rebuild it.
    """
    rows_by_file = _group_rows(
        sql("SELECT file_id, op, row_key, payload FROM backup_rows")
    )
    files = sql("SELECT file_id, backup_id, row_count, checksum FROM backup_files")
    damaged_ids = {
        backup_id
        for file_id, backup_id, count, checksum in files
        if count != len(rows_by_file[file_id])
        or checksum not in (None, _checksum(rows_by_file[file_id]))
    }
    rows_by_backup = _group_rows(
        sql(
            "SELECT backup_id, seq, record_id, txn_id, op, row_key, payload FROM backup_rows"
        )
    )
    full_backups = sql(
        "SELECT dataset_id, to_seq, backup_id FROM backup_sets WHERE kind = 'full'"
    )
    logs = sql("""
        SELECT dataset_id, from_seq, to_seq, backup_id FROM backup_sets
        WHERE kind = 'log' AND NOT copy_only
    """)
    bases, logs = (
        _group_rows(b for b in backups if b[-1] not in damaged_ids)
        for backups in (full_backups, logs)
    )
    for dataset_id, target_seq, backup_id in (
        b for b in full_backups if b[-1] in damaged_ids
    ):
        base_seq, base_id = max(
            (b for b in bases[dataset_id] if b[0] < target_seq),
            default=(target_seq, None),
        )
        reachable_seq = base_seq
        for from_seq, to_seq, _ in sorted(logs[dataset_id]):
            reachable_seq = (
                max(reachable_seq, to_seq)
                if from_seq <= reachable_seq
                else reachable_seq
            )
        if base_id is None or reachable_seq < target_seq:
            yield dataset_id, backup_id, None, None, rows_by_backup[backup_id]
            continue
        log_records = [
            record
            for *_, log_id in logs[dataset_id]
            for record in rows_by_backup[log_id]
        ]
        committed = {
            txn
            for seq, _, txn, op, _, _ in log_records
            if op == "C" and seq <= target_seq
        } - {None}
        replayed = rows_by_backup[base_id] + [
            r for r in log_records if r[0] > base_seq and r[2] in committed
        ]
        latest_by_key = {
            r[4]: r
            for r in sorted(replayed, key=lambda r: r[:2])
            if r[3] in ("I", "U", "D")
        }
        expected = {
            key: r[5]
            for key, r in latest_by_key.items()
            if key is not None and r[3] != "D"
        }
        yield dataset_id, backup_id, base_id, expected, rows_by_backup[backup_id]


def rebuild_damaged_fulls(rows, sql):
    file_stats = _group_rows(
        sql("SELECT backup_id, row_count, checksum FROM backup_files")
    )
    expected = []
    for dataset_id, backup_id, base_id, rebuilt, _ in _find_damaged_fulls(sql):
        counts, checksums = zip(*file_stats[backup_id])
        if base_id is None:
            expected.append(
                (backup_id, dataset_id, None, sum(counts), None, "unverifiable")
            )
            continue
        rebuilt_checksum = _checksum(("I", *row) for row in rebuilt.items())
        matches = len(rebuilt) == sum(counts) and (
            None in checksums or rebuilt_checksum == sum(checksums)
        )
        status = "count_agrees" if None in checksums else "proven"
        summary = sum(counts), len(rebuilt), status if matches else "contradicted"
        expected.append((backup_id, dataset_id, base_id, *summary))
    assert bag(rows) == bag(expected)


def locate_damaged_rows(rows, sql):
    expected = []
    for _, backup_id, base_id, rebuilt, records in _find_damaged_fulls(sql):
        if base_id is None:
            expected.append((backup_id, None, "unverifiable", None))
            continue
        stored = _group_rows(record[4:] for record in records)
        for key in rebuilt.keys() | stored.keys():
            problems = {
                "lost": not stored[key],
                "extra": key not in rebuilt,
                "altered": key in rebuilt
                and any(p != rebuilt[key] for (p,) in stored[key]),
                "repeated": len(stored[key]) > 1,
            }
            expected += [
                (backup_id, key, name, rebuilt.get(key))
                for name in problems
                if problems[name]
            ]
    assert bag(rows) == bag(expected)


def history_reorganize(rows, sql):
    input_rows = [
        (*row[:-2], _to_text(row[-2]), _to_text(row[-1]))
        for row in sql("FROM people_archive")
    ]
    assert bag(row[:-1] for row in rows) == bag(input_rows)
    blocks = _group_rows(
        (row.block_no, row.person_id, row.valid_from, row.valid_to) for row in rows
    )
    assert set(blocks) <= set(range(64))
    assert max(map(len, blocks.values())) <= math.ceil(len(rows) / 32)
    for column in range(3):
        block_values = [[row[column] for row in block] for block in blocks.values()]
        ranges = [(min(values), max(values)) for values in block_values]
        overlaps = sum(
            low < v < high
            for values in block_values
            for v in values
            for low, high in ranges
        )
        assert overlaps / len(rows) <= 0.25 * len(blocks)
