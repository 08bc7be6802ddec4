"""Exceptions for problems with a job's input or target that an operator can fix."""


class JobError(RuntimeError):
    """A job aborted. It has published nothing since its last commit."""


class SchemaError(JobError):
    """An input column is missing or has an incompatible type."""


class IntegrityError(JobError):
    """A key is null, duplicated or orphaned, or a required column is null."""


class WarehouseNotReady(JobError):
    """The warehouse has never been loaded, or a load is incomplete."""
