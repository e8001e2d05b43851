"""Folder and table layout of a price lake.

A lake lives under one root on any Hadoop-compatible file system::

    <root>/raw/<entity>/import/          bulk vendor files, replaced by each import
    <root>/raw/<entity>/stream/<batch>/  one folder per archived micro-batch
    <root>/raw/<entity>/merged/<range>/  archived micro-batches merged into large files
    <root>/views/<entity>/               typed table, partitioned by assetCode/date
    <root>/speed/<entity>/               default sink of the typed speed streams
    <root>/checkpoints/<query>/          streaming checkpoints, outside the raw zone
    <root>/warehouse/                    location of the lake's database

``entity`` is ``ticks`` or ``candles``.  The batch views are catalog tables
named ``<database>.<entity>`` whose files live under ``views/``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class Lake:
    root: str
    database: str = "pricelake"

    def __post_init__(self) -> None:
        # Spark's catalogs accept letters, digits and underscores in database names.
        if not re.fullmatch(r"[A-Za-z0-9_]+", self.database):
            raise ValueError(f"database name {self.database!r} may hold only letters, digits and _")
        if not self.root:
            raise ValueError("a lake needs a root folder")

    def _join(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def raw_dir(self, entity: str) -> str:
        return self._join("raw", entity)

    def import_dir(self, entity: str) -> str:
        return self._join("raw", entity, "import")

    def stream_dir(self, entity: str) -> str:
        return self._join("raw", entity, "stream")

    def merged_dir(self, entity: str) -> str:
        return self._join("raw", entity, "merged")

    def view_dir(self, entity: str) -> str:
        return self._join("views", entity)

    def speed_dir(self, entity: str) -> str:
        return self._join("speed", entity)

    def checkpoint_dir(self, name: str) -> str:
        return self._join("checkpoints", name)

    @property
    def warehouse_dir(self) -> str:
        return self._join("warehouse")

    def table(self, entity: str) -> str:
        """The view's catalog name, quoted so any database name is safe."""
        return f"`{self.database}`.`{entity}`"
