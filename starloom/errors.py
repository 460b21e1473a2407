"""Public exceptions that callers may want to handle."""

from pyspark.sql import DataFrame


class ConstraintViolation(Exception):
    """Raised when rows violate a declared constraint. Nothing is published.

    ``violations`` contains every violation, with the schema of ``schema.audit.VIOLATIONS``. It is
    lazily evaluated and may be large, so write it out rather than collecting it.
    """

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


class PublishConflict(Exception):
    """Raised when a concurrent writer publishes first. Retry from that writer's release."""


class InvalidLoad(ValueError):
    """Raised when load options are incompatible with each other or with the warehouse."""


class StateOutOfOrder(Exception):
    """Part of a source state came after a later state had been merged, so it cannot be."""
