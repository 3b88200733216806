"""Exceptions raised when validation prevents a job from starting."""


class InputError(ValueError):
    """Raised when an input is missing or malformed."""


class EmptyRequestError(ValueError):
    """Raised when the request selects nothing to reconcile."""
