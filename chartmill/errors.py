"""Exceptions that abort a job before it modifies any table."""


class ChartmillError(Exception):
    """Base class of the errors raised by this package."""


class EmptySourceError(ChartmillError):
    """A source has no data rows, so loading it would empty the target table."""


class MalformedSourceError(ChartmillError):
    """A source violates its file format, so values would be lost or misaligned."""


class SchemaError(ChartmillError):
    """A required table or column is missing, or two names collide."""


class ConfigurationError(ChartmillError):
    """The Spark session or the job's arguments lack a required setting."""
