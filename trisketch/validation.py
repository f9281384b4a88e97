"""Argument validation for operators and jobs."""


def require_positive(**values: int) -> None:
    """Raise ``ValueError`` with the argument's name if any value is not a positive integer."""
    for name, value in values.items():
        if isinstance(value, bool) or not isinstance(value, int) or value < 1:
            raise ValueError(f"{name} must be an integer of at least 1, got {value!r}")
