"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from offblock.plans import (
    features,
    ingestion,
    live,
    maps,
    network,
    patterns,
    reports,
    scoring,
    study,
    training,
    upkeep,
)

Job = Callable[..., DataFrame]

TOPICS = (
    study,
    ingestion,
    upkeep,
    reports,
    maps,
    patterns,
    network,
    features,
    training,
    scoring,
    live,
)


def get_topic_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a topic module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {name: job for topic in TOPICS for name, job in get_topic_jobs(topic).items()}
