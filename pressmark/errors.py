"""Application errors raised by jobs, as opposed to Spark or storage failures."""


class PressmarkError(Exception):
    """Base class for all pressmark errors."""


class NoCompleteVersionError(PressmarkError):
    """Raised when a directory contains no complete version that is safe to read."""


class SchemaMismatchError(PressmarkError):
    """Raised when stored tables do not match their declared schemas or metadata."""


class IntegrityError(PressmarkError):
    """Raised when data fails an integrity check required for publishing."""


class DisallowedStatementError(PressmarkError):
    """Raised when a SQL statement is not a read-only query against the allowed tables."""


class InvalidSchemaError(PressmarkError):
    """Raised when a JSON Schema is malformed or uses an unsupported constraint."""
