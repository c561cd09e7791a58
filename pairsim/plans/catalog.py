"""Registry for looking up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pairsim.plans import (
    augmentation,
    batches,
    ensembles,
    evaluation,
    pair_files,
    profiles,
    runs,
    streams,
    submissions,
    tokens,
    training,
    vectors,
)

MODULES = (
    pair_files,
    profiles,
    tokens,
    batches,
    training,
    runs,
    evaluation,
    submissions,
    ensembles,
    augmentation,
    vectors,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `MODULES`, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
