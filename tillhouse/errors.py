"""Exceptions caused by invalid data rather than bugs in the code."""


class DataQualityError(Exception):
    """Raised when data fails a quality check required for a job to continue."""
