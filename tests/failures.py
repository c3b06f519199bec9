"""Fault injection that crashes a job after it writes data but before it commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from cursorsift.sources.storage import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_publishing(part_of_path: str) -> Iterator[None]:
    """Fail any attempt to publish a commit or marker whose path contains ``part_of_path``."""
    original_publish = Folder.publish_json

    def publish_or_crash(folder: Folder, name: str, content) -> None:
        if part_of_path in f"{folder.path}/{name}":
            raise SimulatedCrash(name)
        original_publish(folder, name, content)

    with mock.patch.object(Folder, "publish_json", publish_or_crash):
        yield
