"""Exceptions that callers are expected to handle."""


class LoadcastError(Exception):
    """Base class for loadcast exceptions."""


class NoDataError(LoadcastError):
    """Raised when a job's required input data is missing."""


class IngestError(LoadcastError):
    """Raised when a feed fails to ingest. Rerunning the job retries the feed."""


class NoModelError(LoadcastError):
    """Raised when scoring is requested but no saved model exists."""
