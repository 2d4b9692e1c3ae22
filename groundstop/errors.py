"""Exceptions for user-fixable errors. The CLI prints them without a traceback."""


class GroundstopError(Exception):
    """Base class for errors caused by invalid input or settings."""


class MissingInputError(GroundstopError):
    """An input path is empty or does not contain the data the job requires."""


class OutputExistsError(GroundstopError):
    """A job would overwrite existing output."""


class BadRecordsError(GroundstopError):
    """A job in strict mode found bad records that would otherwise only be quarantined."""


class TooFewRowsError(GroundstopError):
    """There are too few rows to populate every fold."""


class ConvergenceError(GroundstopError):
    """A solver required to reach the optimum hit its iteration limit before converging."""


class InvalidSetting(GroundstopError, ValueError):
    """A parameter has a value that the job does not support."""
