"""Jobs that run the streaming sinks until all available input is processed.

With an ``inbox``, a job processes the files added there since its last run, at most
``batch_bytes`` per batch. Without one, it backfills from the stored table in the data directory, in
at least ``deliveries`` batches. In both cases it resumes from where the previous run stopped.
"""
