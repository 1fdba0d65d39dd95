"""Idempotent jobs that update a warehouse or publish reports."""


class JobFailed(RuntimeError):
    """Raised when the data prevents a job from continuing. ``row_count`` counts failing rows."""

    def __init__(self, message: str, row_count: int | None = None):
        super().__init__(message)
        self.row_count = row_count


class LoadRejected(JobFailed):
    """Raised when nothing could be loaded for a date. The history table is left unchanged."""


class QualityGateFailed(JobFailed):
    """Raised when the marts violate a data quality rule that blocks publishing."""


class UpstreamTaskNotReady(JobFailed):
    """Raised when a task is run before its upstream tasks have succeeded."""
