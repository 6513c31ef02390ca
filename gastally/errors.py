"""Exceptions that abort a job before it writes any output."""


class AuditInputError(ValueError):
    """Raised when the inputs or configuration are invalid for the requested job."""


class NoBillsError(AuditInputError):
    """Raised when no bill folder contains an XML file, which usually indicates an incorrect path."""


class UnknownBillError(AuditInputError):
    """Raised when a selected file name does not match an XML bill of the given account."""
