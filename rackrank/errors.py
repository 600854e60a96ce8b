"""Exceptions for expected job failures."""


class JobError(Exception):
    """Base class for job failures with a user-facing error message."""


class InputError(JobError):
    """Raised when an input is missing or does not match the required schema."""


class RejectedRowsError(JobError):
    """Raised when ingestion rejects rows in strict mode."""


class ConsistencyError(JobError):
    """Raised when a result fails a consistency check before publishing."""
