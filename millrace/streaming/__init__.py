"""Structured Streaming forms of the logbook and alert jobs, kept current by idempotent upserts."""


class StopRequested(RuntimeError):
    """Raised inside a micro-batch to stop a stream early, as a crash would."""
