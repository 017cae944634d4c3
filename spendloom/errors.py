"""Exceptions that a scheduler should distinguish from unexpected crashes."""

from pyspark.sql import DataFrame


class RejectedInputError(ValueError):
    """Raised when a job configured to fail on invalid input encounters any."""


class UnfinishedWriteError(RuntimeError):
    """Raised when a table may be missing days due to an in-progress or interrupted overwrite."""


def require_empty(rejected: DataFrame, description: str) -> None:
    """Raise `RejectedInputError` with a row count and an example row if `rejected` is not empty."""
    example = rejected.first()
    if example is not None:
        raise RejectedInputError(
            f"{rejected.count()} {description}, for example {example.asDict()}"
        )
