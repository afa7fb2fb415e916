"""Errors that stop a job before it can publish a wrong table."""


class WarehouseError(Exception):
    """Base of the errors that the library raises."""


class ConfigurationError(WarehouseError):
    """The session lacks a setting that a job needs."""


class DataQualityError(WarehouseError):
    """The data breaks a rule that a table was declared to keep."""


class LoadOrderError(WarehouseError):
    """A load came out of turn, or another writer committed first."""
