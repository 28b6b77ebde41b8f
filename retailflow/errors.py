"""Exceptions raised when a job cannot commit its output or serve a query."""


class BatchRejectedError(ValueError):
    """Raised when a job rejects its entire input batch and commits nothing."""


class InconsistentStoreError(RuntimeError):
    """Raised when the tables written by a job fail its consistency check."""


class StaleLayoutError(RuntimeError):
    """Raised when a table has been modified since its read-optimized copy was last refreshed."""
