"""Exceptions for invalid job input. Missing or already existing files raise Python's built-in exceptions."""


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


class NoTrainingRowsError(ValueError):
    """Raised when there are too few rows to fit a model."""
