"""Errors that stop a job. A scheduler sees each of them as a failed task."""


class LakeError(Exception):
    """Base class for all errors explicitly raised by this library."""


class MissingColumnsError(LakeError):
    """An input is missing required columns."""


class DataQualityError(LakeError):
    """Data failed a quality check that must pass before it is published."""


class LakeLockedError(LakeError):
    """Another run is writing to the lake."""
