"""Create, restore and audit backups.

``exports`` and ``daily_logs`` back up a single unversioned table of any schema to Parquet, while
``tables`` and ``open_copies`` back up a versioned table. The other modules operate on an entire
backup store: a manifest (see ``plans``) covering many datasets, and their records.
Each record has the columns ``record_id``, ``backup_id``, ``file_id``, ``seq``, ``logged_at``,
``txn_id``, ``op``, ``row_key`` and ``payload``.
"""
