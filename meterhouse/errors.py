"""Custom exceptions raised by Meterhouse jobs."""


class MeterhouseError(Exception):
    """Base class for all Meterhouse errors."""


class SettingsError(MeterhouseError):
    """A path or option is invalid. Raised before any data is read or written."""


class SchemaDriftError(MeterhouseError):
    """A table's columns or types differ from its declared schema."""


class CatalogError(MeterhouseError):
    """The pricing catalog is missing, lacks a required column or has no active models."""


class IntegrityError(MeterhouseError):
    """Written rows failed verification, so they were not published."""


class ConcurrentWriteError(MeterhouseError):
    """Another job published the same table first."""
