"""Exceptions raised before a job writes any output."""


class DeliveryError(ValueError):
    """The input cannot be processed as requested, for example because files are unpaired."""


class OutputExistsError(FileExistsError):
    """The output directory contains files that the job is not allowed to overwrite."""
