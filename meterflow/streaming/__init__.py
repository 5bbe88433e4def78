"""Structured Streaming jobs that keep tables current as raw files arrive.

Every stream keeps its progress in a checkpoint folder, so stopping a job
and starting it again resumes where it left off. Merges into stored tables
run in ``foreachBatch`` and are idempotent: replaying a batch after a
failure gives the same table.
"""
