"""Exceptions raised by this package's jobs. Spark and database errors propagate unchanged."""


class LoadError(Exception):
    """Base class for this package's errors."""


class SchemaMismatchError(LoadError):
    """An input is missing a column, or two inputs that must have the same columns do not."""


class DuplicateKeyError(LoadError):
    """A batch that requires unique keys contains duplicates."""


class TargetError(LoadError):
    """A required target table is missing, or cannot be fully read or written."""
