"""Exceptions that callers are expected to handle."""


class DataQualityError(ValueError):
    """Raised in strict mode for input that lenient mode would quarantine or report."""


class ConcurrentCommitError(RuntimeError):
    """Raised when another job committed to the same table store first. Reopen the store and retry."""
