"""Exceptions raised by the library."""


class ErstwhileError(Exception):
    """Base class for all library errors."""


class VersioningError(ErstwhileError):
    """Versioning is disabled but the operation requires it enabled, or vice versa."""


class SchemaError(ErstwhileError):
    """A column is unknown or protected, or two tables have mismatched schemas."""


class ConstraintError(ErstwhileError):
    """Rows violate the primary key or a column constraint."""


class ConsistencyError(ErstwhileError):
    """Validity periods violate the invariants of a versioned table."""


class BackupError(ErstwhileError):
    """A backup cannot be taken or restored."""


class StoreError(ErstwhileError):
    """The requested data is missing from a store, or a concurrent writer published first."""


class ArrivalOrderError(ErstwhileError):
    """Streaming rows arrived in an order that prevents the job from producing a correct result."""
