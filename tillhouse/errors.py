"""Exceptions raised by jobs and data quality checks."""

from collections.abc import Mapping


class ConstraintViolationError(Exception):
    """Rows violate a table's key, not-null or range constraints. Nothing was committed."""

    def __init__(self, table: str, violations: Mapping[str, int]):
        self.table = table
        self.problems = dict(violations)
        details = ", ".join(
            f"{violation} ({count})" for violation, count in violations.items()
        )
        super().__init__(f"{table}: {details}")


class ConcurrentModificationError(Exception):
    """Another job modified a table that this job used. Nothing was committed; retry the job."""


class CheckFailed(Exception):
    """Stored tables failed a data quality check and should not be used by downstream jobs."""


class ConfigurationError(RuntimeError):
    """A required setting or warehouse is missing. The message explains how to fix it."""


def raise_on_violations(table: str, counts: Mapping[str, int]) -> None:
    """Raise a `ConstraintViolationError` listing the violations with a nonzero count, if any."""
    violations = {violation: count for violation, count in counts.items() if count}
    if violations:
        raise ConstraintViolationError(table, violations)
