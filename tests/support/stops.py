"""Fault injection that simulates a cluster failure at a chosen step of a job."""

from unittest.mock import patch


class Stopped(Exception):
    pass


def inject_failure(module, function_name):
    """Return a context manager that patches the named function to raise `Stopped`."""
    return patch.object(module, function_name, side_effect=Stopped)
