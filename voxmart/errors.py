"""Exceptions that callers of the library are expected to handle."""


class ConstraintViolation(Exception):
    """A write would violate a constraint, so nothing was published."""


class ConcurrentWrite(Exception):
    """Another job published first; this job published nothing and can be retried."""


class SourceError(Exception):
    """A source returned data that cannot be staged."""
