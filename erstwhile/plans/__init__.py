"""Select and validate restore plans from the manifest, without reading any backup data.

A manifest has one row per backup: ``backup_id``, ``dataset_id``, ``kind``, ``copy_only``,
``from_seq``, ``to_seq``, ``base_id`` and ``taken_at``. A full backup contains an entire table. A
differential backup (diff) contains the net changes since its base full backup. A log backup
contains every change with ``from_seq < seq <= to_seq``. Copy-only backups do not affect later
backups.
"""
