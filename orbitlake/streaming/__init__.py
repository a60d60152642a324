"""Structured Streaming jobs. Each `start_...` function returns a running `StreamJob`.

Every job writes each micro-batch exactly once, even across retries and restarts. Batches are
bounded in size. Jobs that depend on arrival order sort each batch in slices and persist their
state in a `Summary` with one row per key. This keeps backlog processing distributed across all
executors, even when the data is heavily skewed towards one satellite.
"""
