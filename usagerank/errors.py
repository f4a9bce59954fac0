"""Validation errors raised before a job writes any output."""


class InvalidInput(ValueError):
    """Raised when the input data or its specification is invalid for the job."""
