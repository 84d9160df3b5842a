"""Decorators that make batch jobs restartable."""

import hashlib
import json
import logging
from collections.abc import Callable
from functools import wraps

from tillflow.storage import Folder
from tillflow.warehouse import LayeredWarehouse, Warehouse

BatchJob = Callable[[Warehouse], None]

_log = logging.getLogger(__name__)


def once(job: BatchJob, name: str | None = None) -> BatchJob:
    """Make a job idempotent by recording its configuration and a completion marker in the output folder.

    A completed job is skipped. An interrupted job runs again and keeps the outputs it already published.
    Those would be invalid for different inputs, locations, layering or settings, so such a run is
    rejected: to recompute results, give the warehouse a new output folder. Jobs that write the same
    output must share one `name`.
    """
    name = name or job.__name__

    @wraps(job)
    def run(house: Warehouse) -> None:
        started_dir = house.folder("_started")
        finished_dir = house.folder("_finished")
        config = _describe_pipeline_config(house)
        started_dir.write_text(name, json.dumps(config))
        saved_config = json.loads(started_dir.read_text(name))
        if changed_keys := [
            key for key in config if saved_config.get(key) != config[key]
        ]:
            raise RuntimeError(
                f"{name} wrote to {house.output_dir} with other {' and '.join(changed_keys)}; choose a new output folder"
            )
        if (finished_dir / name).exists():
            _log.info("skipping %s: it finished in %s before", name, house.output_dir)
            return
        job(house)
        finished_dir.write_text(name, "")

    return run


def once_from_raw(job: BatchJob) -> BatchJob:
    """Apply `once` to a job that reads only raw inputs, so its output does not depend on layering."""
    return wraps(job)(lambda house: once(job)(house.layered()))


def _describe_pipeline_config(house: Warehouse) -> dict[str, object]:
    return {
        "inputs": Folder(house.spark, house.input_dir).uri,
        # Location URIs may contain passwords, so only a digest is stored.
        "locations": hashlib.sha256(
            repr(sorted(house.locations.items())).encode()
        ).hexdigest(),
        "layering": isinstance(house, LayeredWarehouse),
        "settings": repr(house.settings),
    }
