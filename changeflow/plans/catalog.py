"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from changeflow.plans import (
    bronze,
    contacts,
    history,
    messages,
    models,
    monitors,
    quality,
    reports,
    silver,
    upkeep,
    webhooks,
)

MODULES = (
    messages,
    bronze,
    quality,
    silver,
    history,
    reports,
    upkeep,
    webhooks,
    contacts,
    monitors,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
