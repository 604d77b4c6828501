"""Failures caused by what a job was given, as opposed to the cluster it runs on."""


class SettingError(Exception):
    """The session lacks a setting that the job needs."""


class DataError(Exception):
    """The input of a job is unusable. The job has stored nothing."""


class MissingRunError(DataError):
    """A stage was asked for a run that the stage before it has not produced."""


class ConstraintError(DataError):
    """Rows offered to a table break one of its constraints."""
