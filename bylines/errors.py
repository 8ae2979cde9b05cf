"""Exceptions raised by jobs before they write their output."""

from collections.abc import Mapping, Sequence


class SourceError(Exception):
    """A collection cannot be used as input."""


class EmptySourceError(SourceError):
    """The collection contains no articles; continuing would delete the stored profiles."""


class SchemaError(SourceError):
    """Required columns are absent (``missing``) or have the wrong type (``mistyped``: name to actual type)."""

    def __init__(self, missing: Sequence[str], mistyped: Mapping[str, str]):
        super().__init__(list(missing), dict(mistyped))
        self.missing, self.mistyped = self.args

    def __str__(self) -> str:
        problems = [f"{name} is missing" for name in self.missing]
        problems += [
            f"{name} has the wrong type {actual_type}"
            for name, actual_type in self.mistyped.items()
        ]
        return "not an article collection: " + ", ".join(problems)


class OverlapError(ValueError):
    """Writing to a target would delete or corrupt other data that the job needs."""


class ConvergenceError(RuntimeError):
    """An iterative algorithm reached its iteration limit without converging."""
