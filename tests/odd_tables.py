"""Generate small random edge-case tables that satisfy only their key and not-null constraints.

All values are synthetic, including password hashes and malformed JSON. Values are sampled from
small pools so that ties, duplicates and exact matches with the jobs' default timestamps are
common. The data is skewed: one hot key accounts for about a third of each table.
"""

import random
import zlib
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from erstwhile.sources.tables import TABLE_SCHEMAS
from tests.support import OPEN_END, OPEN_END_MILLIS, arrow_table


def _boundary_timestamps(*iso_strings, tick):
    return [
        datetime.fromisoformat(text) + n * tick
        for text in iso_strings
        for n in (-1, 0, 0, 1)
    ]


# 2021-03-14 02:30 does not exist in America/New_York (daylight saving time gap).
EMPLOYEE_TIMES = _boundary_timestamps(
    *(
        "2018-06-01",
        "2019-01-01",
        "2019-08-17 10:00",
        "2020-01-01",
        "2020-02-03",
        "2020-09-09",
    ),
    *(
        "2021-01-01",
        "2021-02-01",
        "2021-02-02",
        "2021-03-14 02:30",
        "2021-05-04 23:39:14.462",
    ),
    *("2021-05-05 23:39:14.462", "2021-05-05 23:54:30.728", "2021-06-01", "2021-11-01"),
    tick=timedelta(milliseconds=1),
)
FEED_TIMES = _boundary_timestamps(
    *("2021-03-14 02:30", "2021-06-01", "2021-06-15", "2021-07-01", "2021-08-15"),
    *("2021-08-20 12:00", "2021-09-01", "2021-09-15", "2021-10-01", "2021-11-01"),
    tick=timedelta(milliseconds=1),
)
PEOPLE_TIMES = _boundary_timestamps(
    *(
        "1969-12-31 23:59:59.9995",
        "2016-03-13 08:00",
        "2016-05-31 23:12",
        "2016-05-31 23:13",
    ),
    *("2021-01-01", "2021-03-14 02:30", "2021-11-01", "2021-11-02"),
    *["2021-10-26 18:53:08.816458"] * 5,
    tick=timedelta(microseconds=1),
)
BACKUP_TIMES = _boundary_timestamps(
    "2021-10-02",
    "2021-10-10",
    "2021-10-20 12:00",
    "2021-10-25",
    tick=timedelta(microseconds=1),
)

DEPARTMENTS = [
    *(
        "Dispatch",
        "Dispatch",
        " dISPATCH ",
        "Dispatch\n",
        "DİSPATCH",
        "Billing",
        "Help Desk",
    ),
    *("Field Service", "", "Café", "Café"),
]
NAMES = ["Ann", "Ann", "Ann", "Ann", "", "Ａ|\t", "\U0001f600" * 100, "x" * 100 + " "]
SALARIES = [
    "0",
    "-5",
    "29999.99",
    "30000",
    "49999.99",
    "50000",
    "60000.01",
    "99999999.99",
]
TIME_TEXTS = [
    *(
        None,
        "",
        "  ",
        "2021-10-01",
        " 2021-10-01T23:59:59.9999999 ",
        "2021-03-14 02:30:00.5",
    ),
    *(
        "0001-01-01",
        "0000-01-01",
        "9999-12-31 23:59:59.9999999",
        "1969-12-31 23:59:59.9995",
    ),
    *(
        "2021-02-29",
        "2020-02-29",
        "1582-10-10",
        "2021-13-01",
        "2021-10-01 24:00:00",
        "2021-10",
    ),
    *(
        "2021-10-01 23:59:60",
        "2021-10-01 10:00",
        "2021-10-01 10:00:00.",
        "2021-10-01\n",
        "now",
    ),
    *(
        "2021-10-01 10:00:00.12345678",
        "2021-10-01 10:00:00Z",
        "\t2021-10-01",
        "２021-10-01",
    ),
]
CUSTOM_FIELDS = [
    *(
        None,
        "",
        "none",
        "{}",
        "null",
        '{"other_languages": []}',
        '{"other_languages": null}',
    ),
    *('{"other_languages": ["a", "\\u00e5\\"", "a"]}', ' {"other_languages": [""]}\n'),
    *('{"other_languages": ["a", 1]}', '{"other_languages": ["a", null]}'),
    *('{"other_languages": "[\\"a\\"]"}', '{"other_languages": [["a"]]}'),
    *('{"other_languages": ["a"], "desk": ', '{"other_languages": ["a"]} x'),
    *(
        '{"other_languages": ["a"]}]',
        '{"other_languages": ["a"]}}',
        "{'other_languages': ['a']}",
    ),
    *('[{"other_languages": ["a"]}]', '{"x": {"other_languages": ["a"]}}'),
    *('{"Other_Languages": ["a"]}', '{"d": 1, "d": 2, "other_languages": ["b"]}'),
]


def write_tables(output_dir, tables):
    """Write every table in ``TABLE_SCHEMAS`` as Parquet, empty if it is missing from ``tables``."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema_ddl),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed):
    generator = _TableGenerator(seed)
    return (
        generator.employee_tables()
        | generator.people_tables()
        | generator.backup_tables()
        | generator.others()
    )


class _TableGenerator(random.Random):
    def maybe(self, value, probability=0.93):
        return value if self.random() < probability else None

    def key(self, max_key):
        return 1 if self.random() < 0.33 else self.randint(1, max_key)

    def with_repeats(self, rows):
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * 12
        return self.sample(with_duplicates, len(with_duplicates))

    def period(self, times, open_end):
        sorted_times = sorted(times)
        start = self.randrange(len(sorted_times))
        end = min(
            start + self.choice([-2, 0, 1, 2, 3, 4, 6, 9, 25]), len(sorted_times) - 1
        )
        return sorted_times[start], (
            open_end if self.random() < 0.04 else sorted_times[max(end, 0)]
        )

    def current_period(self, times, open_end):
        return self.choice(times), (
            open_end if self.random() < 0.9 else self.choice([*times, OPEN_END])
        )

    def employee(self, non_null_probability=1.0):
        values = (
            self.choice(NAMES),
            self.choice(["Clerk", "Lead", "Lead"]),
            self.choice(DEPARTMENTS),
            self.choices(["1 Way", "y" * 1024, "y" * 1025], [20, 1, 1])[0],
            Decimal(self.choice(SALARIES)),
        )
        if self.random() < 0.3:
            values = ("Bo", "Lead", "Dispatch", "2 Way", Decimal(100))
        return tuple(self.maybe(value, non_null_probability) for value in values)

    def employee_tables(self):
        sorted_times = sorted(self.choices(FEED_TIMES[5:], k=260))
        arrival_times = [
            self.maybe(ts, 0.7) or self.choice(sorted_times) for ts in sorted_times
        ]
        ops = [*"IUUUUUUDD", "u", None]
        query_types = ["as_of", "between", "from_to", "contained_in"]
        changes = [
            (7 * n, self.maybe(self.key(50)), self.choice(ops))
            + (
                self.choice(
                    [ts, ts, self.choice(FEED_TIMES), self.choice(EMPLOYEE_TIMES)]
                ),
                ts,
            )
            + (self.maybe(n // 4), *self.employee(0.98))
            for n, ts in enumerate(arrival_times)
        ]
        history = [
            (
                self.key(45),
                *self.employee(),
                *self.period(EMPLOYEE_TIMES, OPEN_END_MILLIS),
            )
            for _ in range(180)
        ]
        return {
            "employee": [
                (
                    key,
                    *self.employee(),
                    *self.current_period(EMPLOYEE_TIMES, OPEN_END_MILLIS),
                )
                for key in self.sample(range(1, 41), 32)
            ],
            "employee_history": self.with_repeats(history),
            "employee_changes": self.with_repeats(changes),
            "employee_intake": [
                (3 * n, self.maybe(self.key(60), 0.7), *self.employee(0.97), text)
                for n, text in enumerate(TIME_TEXTS * 4)
            ],
            "audit_requests": [
                (
                    n,
                    self.maybe(self.key(50)),
                    self.choice([*query_types * 3, "as_of", "AS_OF", None]),
                )
                + tuple(map(self.maybe, self.period(EMPLOYEE_TIMES, OPEN_END)))
                for n in range(160)
            ],
        }

    def person(self):
        def flag(probability=0.5):
            return self.maybe(self.random() < probability, 0.8)

        def text():
            return self.choice([None, "", "Ann", "ann "])

        def blob():
            return self.choice([None, b"", b"\x00\xff"])

        if self.random() < 0.3:
            return ("Bo", *[None] * 14, 1)
        return (
            *(
                text(),
                text(),
                flag(),
                text(),
                flag(),
                blob(),
                flag(0.25),
                flag(0.7),
                flag(),
            ),
            *(text(), text(), text(), text(), blob(), self.choice(CUSTOM_FIELDS)),
            self.maybe(self.key(60)),
        )

    def people_tables(self):
        periods = [
            (self.key(60), *self.period(PEOPLE_TIMES, OPEN_END)) for _ in range(220)
        ]
        archive = {(key, start): end for key, start, end in periods}
        return {
            "people": [
                (key, *self.person(), *self.current_period(PEOPLE_TIMES, OPEN_END))
                for key in [1, *self.sample(range(2, 61), 45)]
            ],
            "people_archive": [
                (key, *self.person(), start, end)
                for (key, start), end in archive.items()
            ],
        }

    def manifest(self):
        backups = []
        for dataset_id, count in enumerate([30, 12, 12, 9, 9, 6, 6, 3, 1], start=1):
            last_log_seq = 0
            for end in sorted(self.sample(range(1, 5 * count + 2), count)):
                kind = self.choices(["full", "diff", "log", "tape"], [5, 5, 12, 1])[0]
                copy_only = self.random() < 0.15
                start = end
                base_id = None
                full_backups = [b for b in backups if b[2] == "full"][-2:]
                if kind == "diff" and full_backups:
                    base_id = self.choice(
                        [full_backups[-1][0]] * 6
                        + [full_backups[0][0], len(backups), 999, None]
                    )
                if kind == "log":
                    start = self.choice(
                        [last_log_seq] * 6 + [last_log_seq + 1, last_log_seq - 9, end]
                    )
                    last_log_seq = last_log_seq if copy_only else end
                taken_at = BACKUP_TIMES[end * len(BACKUP_TIMES) // (5 * count + 2)]
                backup_id = len(backups) + 1
                backups.append(
                    (
                        backup_id,
                        dataset_id,
                        kind,
                        copy_only,
                        start,
                        end,
                        base_id,
                        taken_at,
                    )
                )
        return backups

    def record(self, kind, start, end):
        is_log = kind == "log"
        op = self.choice("IUUDCCCRX" if is_log else "IIIIUDC")
        seq = (
            self.randint(min(start, end) - 1, end + 1)
            if is_log or self.random() < 0.1
            else end
        )
        txn_id = self.maybe(seq // 6 + self.randint(0, 2), 0.93 if is_log else 0.2)
        row = self.maybe(self.choice("aAbcdefg")), self.choice(
            [None, "", "p", "p", "p", "é|"]
        )
        return seq, self.choice(BACKUP_TIMES), txn_id, op, *row

    def backup_tables(self):
        backups, files, records = self.manifest(), [], []
        for backup_id, _, kind, _, start, end, _, _ in [
            *backups,
            (999, *backups[-1][1:]),
        ]:
            for _ in range(self.choice([0, *[1] * 12, 2])):
                file_id = len(files) + 1
                file_records = [
                    self.record(kind, start, end) for _ in range(self.randint(0, 8))
                ]
                serialized = [
                    "|".join("<null>" if v is None else v for v in r[3:])
                    for r in file_records
                ]
                checksum = sum(zlib.crc32(text.encode()) for text in serialized)
                recorded_stats = len(file_records) + (
                    self.random() < 0.04
                ), checksum + (self.random() < 0.1)
                file_metadata = (
                    file_id,
                    backup_id,
                    "label",
                    self.random() < 0.5,
                    self.randint(0, 99),
                )
                files.append(
                    (*file_metadata, recorded_stats[0], self.maybe(recorded_stats[1]))
                )
                records += [
                    (100 * file_id + n, backup_id, file_id, *r)
                    for n, r in enumerate(file_records)
                ]
        return {
            "backup_sets": backups,
            "backup_files": files,
            "backup_rows": records + self.choices(records, k=12),
            "restore_steps": [
                step for plan_id in range(30) for step in self.plan(plan_id, backups)
            ],
        }

    def plan(self, plan_id, backups):
        first_id = self.choice([b[0] for b in backups if b[2] == "full"]) - (
            self.random() < 0.2
        )
        step_count = 90 if plan_id == 0 else self.randint(1, 10)
        backup_ids = [
            first_id + n + self.choice([0] * 9 + [-1, 1, 500])
            for n in range(step_count)
        ]
        return [
            (plan_id, 2 * n, backup_id, self.random() < 0.08)
            for n, backup_id in enumerate(backup_ids)
        ]

    def others(self):
        units = ["DAY", "WEEK", "MONTH", "MONTH", "YEAR", "INFINITE", "month", None]
        balances = [None, float("nan"), -100.0, -100.5, -0.0, -1.0, 7.25]
        return {
            "table_catalog": [
                (n, f"db{n}", "main", self.choice(["employee", "people", "People"]))
                + (self.choice([0, 1, 2, 2, 2, 2, 7]), self.maybe(self.randint(1, 14)))
                + (
                    self.choice([None, -1, 0, 1, 9, 10]),
                    self.choice(units),
                    self.random() < 0.8,
                )
                for n in range(1, 11)
            ],
            "customer": [
                (
                    n,
                    "c",
                    None,
                    self.choice(balances),
                    self.choice(["BUILDING", "building", None]),
                )
                for n in range(40)
            ],
            "orders": [
                (n, None, "O", 1.5, self.maybe(FEED_TIMES[1]), None) for n in range(9)
            ],
        }
