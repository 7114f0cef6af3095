"""Runnable jobs on the staffing and backup tables declared in ``sources.tables``.

A job is a function that takes a session and a data directory and returns a DataFrame. Jobs that
write data take an ``output_dir``, which defaults to a new directory in shared storage, and never
modify their input. Results format periods as strings because pandas cannot represent the
open-end timestamp.

A ``.sql`` file next to a job holds the equivalent DuckDB query; the tests compare their results.
"""
