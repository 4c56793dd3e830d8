"""Exceptions that callers can handle separately from Spark errors."""


class DataError(ValueError):
    """Raised when input data fails validation, for example on a missing column or duplicate key."""
