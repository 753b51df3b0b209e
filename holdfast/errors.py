"""User-facing exceptions for missing or invalid job input."""


class MissingInputError(FileNotFoundError):
    """Raised when a table, model or upstream job output is not found at the given path."""


class InvalidDataError(ValueError):
    """Raised when the input exists but the job cannot process it."""
