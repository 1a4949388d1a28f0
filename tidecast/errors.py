"""Exception type that distinguishes invalid input from unexpected failures."""


class InvalidInputError(ValueError):
    """Raised when a table does not meet a run's requirements or would exceed a specified limit."""
