"""Exceptions that fail a job when its input data would make the result unreliable."""

from pyspark.sql import DataFrame


class DataError(ValueError):
    """Raised when the input violates a constraint that the job depends on."""


class LoadError(DataError):
    """Raised when rows cannot be loaded because of a null or duplicate key, or an unparseable value.

    For key violations, ``repeated`` lists every duplicate key.
    """

    def __init__(self, message: str, repeated: DataFrame | None = None) -> None:
        super().__init__(message)
        self.repeated = repeated


class SingleClassError(DataError):
    """Raised when a binary classifier's training data is missing one of the two classes."""
