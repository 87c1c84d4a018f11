"""Exceptions for errors that the user can fix."""


class FirmtreeError(Exception):
    """Base class for errors that the CLI prints without a traceback."""


class ConfigurationError(FirmtreeError):
    """The Spark session is missing a required setting."""


class InputError(FirmtreeError):
    """An input is missing or an argument is invalid."""


class RejectedResponseError(FirmtreeError):
    """Ingestion in strict mode encountered an HTTP error or a non-JSON response body."""


class SnapshotError(FirmtreeError):
    """A feed has no snapshot, or its latest snapshot contains no records."""


class NotPublishedError(FirmtreeError):
    """The requested tables have not been fully written by any build."""
