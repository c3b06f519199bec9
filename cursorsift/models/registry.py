"""Model registry that stores detector versions and tracks the serving version."""

from pyspark.sql import SparkSession

from cursorsift.models.detector import Detector
from cursorsift.sources.storage import Folder


class ModelRegistry:
    """File-based registry of detector versions under ``folder``. Assumes a single writer.

    Each promotion is a small file published atomically after its version is saved, so readers see
    either the old version or the new one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def _numbers(self, subdir: str) -> list[int]:
        names = (name.removesuffix(".json") for name in self._folder.names(subdir))
        return sorted(int(name) for name in names if name.isdigit())

    def add(self, detector: Detector) -> int:
        """Save a detector as the next version without promoting it."""
        version = max(self._numbers("versions"), default=0) + 1
        detector.save(self._spark, self.folder_of(version))
        return version

    def folder_of(self, version: int) -> str:
        """Return the storage path for ``version``."""
        return f"{self._folder.path}/versions/{version}"

    def promote(self, version: int) -> None:
        """Promote a saved version to serving. Promote an earlier version to roll back."""
        promotion_id = max(self._numbers("promotions"), default=0) + 1
        self._folder.publish_json(
            f"promotions/{promotion_id}.json", {"version": version}
        )

    @property
    def serving_version(self) -> int | None:
        """The most recently promoted version, or ``None`` if there are no promotions."""
        latest_id = max(self._numbers("promotions"), default=None)
        return (
            latest_id
            and self._folder.read_json(f"promotions/{latest_id}.json")["version"]
        )

    def serving(self) -> Detector:
        """Load the serving detector from storage."""
        return Detector.load(self._spark, self.folder_of(self.serving_version))
