"""Public exceptions raised by the library."""


class NoUsableRowsError(ValueError):
    """Raised when the training data contains no valid examples."""

    def __init__(self) -> None:
        super().__init__(
            "no usable row to train on: each needs a valid label and finite features"
        )


class ResumeMismatchError(ValueError):
    """Raised when a training checkpoint does not match the current settings or data."""


class NotConvergedError(ValueError):
    """Raised when a solver stalls or reaches its iteration limit before converging."""


class EncodingError(ValueError):
    """Raised when a vocabulary is empty or cannot be converted to named indicator columns."""


def require(condition: bool, message: str) -> None:
    """Raise ``ValueError`` if ``condition`` is false. Used to validate arguments before any Spark job runs."""
    if not condition:
        raise ValueError(message)
