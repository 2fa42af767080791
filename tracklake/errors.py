"""User-facing exceptions for missing or invalid job input."""


class TracklakeError(Exception):
    """Base class for all exceptions the library raises explicitly."""


class MissingInputError(TracklakeError, FileNotFoundError):
    """Raised when a required folder, table or saved model does not exist."""


class UnusableInputError(TracklakeError, ValueError):
    """Raised when the input exists but the job cannot process it."""
