"""Registry of message schema versions."""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from tickflow.schemas.avro_schema import load_schema
from tickflow.settings import SettingError


@dataclass(frozen=True)
class SchemaRegistry:
    """Message schemas keyed by version number. The highest version is the reader schema."""

    schemas: Mapping[int, dict]

    def __post_init__(self) -> None:
        if not self.schemas:
            raise SettingError("the schema registry is empty")

    @classmethod
    def from_folder(cls, folder: str) -> "SchemaRegistry":
        """Load a directory of schema files named by version: ``1.avsc``, ``2.avsc``, etc."""
        files = (path for path in Path(folder).glob("*.avsc") if path.stem.isdecimal())
        return cls({int(path.stem): load_schema(str(path)) for path in files})

    @property
    def first_version(self) -> int:
        """The lowest version, assumed for unversioned payloads that predate the registry."""
        return min(self.schemas)

    @property
    def latest(self) -> dict:
        """The schema with the highest version."""
        return self.schemas[max(self.schemas)]
