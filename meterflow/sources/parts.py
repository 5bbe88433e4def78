"""Tables of day partitions that change by whole finished writes.

Parquet cannot replace a partition in one step: deleting the old files and
moving new ones in leaves a gap in which a stopped job has lost the day. Here a
write never touches files that are there. It puts its rows in a folder of its
own, ``<path>/v=<name>/pickup_date=<day>/``, and then notes in one small file,
``<path>/_log/<number>.json``, which folders hold each day from now on. Readers
follow the newest note. A write that stops before its note is as if it had never
begun, and starting it again needs no cleanup; earlier states stay readable.

One writer at a time may change a table. Folders that no state needs any more
are left for the operator's retention rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterflow.sources import storage

DAY = "pickup_date"
# Folders of rows that only repeat earlier ones in fewer files; streams of new rows skip them.
MERGED = "merged"


@dataclass(frozen=True)
class Parts:
    """One state of a table: for each partition, such as 'pickup_date=2022-03-15', the folders that hold it."""

    number: int
    folders: dict[str, tuple[str, ...]]


@dataclass
class PartTable:
    """A table of ``schema`` (or its DDL text) at ``path``, partitioned by ``pickup_date``."""

    spark: SparkSession
    path: str
    schema: StructType | str

    def __post_init__(self) -> None:
        if isinstance(self.schema, str):
            self.schema = StructType.fromDDL(self.schema)

    # -- states -------------------------------------------------------------
    def numbers(self) -> list[int]:
        """The numbers of all finished states, oldest first."""
        names = storage.child_files(self.spark, f"{self.path}/_log")
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def parts(self, number: int | None = None) -> Parts | None:
        """The newest state, or an earlier one; none before the first write."""
        numbers = self.numbers()
        if number is None:
            number = numbers[-1] if numbers else None
        elif number not in numbers:
            raise ValueError(f"{self.path} has no state {number}")
        if number is None:
            return None
        noted = json.loads(storage.read_text(self.spark, f"{self.path}/_log/{number:09d}.json"))
        return Parts(number, {part: tuple(folders) for part, folders in noted.items()})

    def last_changed(self) -> list[str]:
        """The partitions whose folders the newest state changed, in order."""
        new = self.parts()
        if new is None:
            return []
        old = self.parts(new.number - 1).folders if new.number else {}
        return sorted(part for part in {*new.folders, *old} if new.folders.get(part) != old.get(part))

    def _note(self, folders: dict[str, tuple[str, ...]]) -> Parts:
        """Make a state the newest one."""
        numbers = self.numbers()
        number = numbers[-1] + 1 if numbers else 0
        storage.write_text(self.spark, f"{self.path}/_log/{number:09d}.json", json.dumps(folders, sort_keys=True))
        return Parts(number, folders)

    # -- reads --------------------------------------------------------------
    def read(self, number: int | None = None) -> DataFrame:
        """The rows of a finished state, the newest by default."""
        state = self.parts(number)
        return self.read_parts(state.folders if state else {})

    def read_parts(self, folders: dict[str, tuple[str, ...]]) -> DataFrame:
        """The rows of some partitions; filters on the day skip the other days' files."""
        columns = [field.name for field in self.schema]
        held: dict[str, set[str]] = {}
        for part, names in folders.items():
            for name in names:
                held.setdefault(name, set()).add(part)
        paths = []
        for name, wanted in sorted(held.items()):
            whole = set(storage.child_dirs(self.spark, f"{self.path}/{name}")) == wanted
            paths += [f"{self.path}/{name}"] if whole else [f"{self.path}/{name}/{part}" for part in sorted(wanted)]
        if not paths:
            return self.spark.createDataFrame([], self.schema).select(*columns)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths).select(*columns)

    # -- writes -------------------------------------------------------------
    def _write(self, rows: DataFrame, kind: str) -> tuple[str, list[str]]:
        """Write rows to a new folder; returns its name and partitions."""
        name = f"v={kind}-{uuid.uuid4().hex}"
        # Zstandard halves hexadecimal keys, which the default codec stores at full length.
        rows.write.mode("errorifexists").option("compression", "zstd").partitionBy(DAY).parquet(f"{self.path}/{name}")
        return name, storage.child_dirs(self.spark, f"{self.path}/{name}")

    def append(self, rows: DataFrame) -> list[str]:
        """Add rows, repeats included; returns the partitions that got some."""
        name, added = self._write(rows, "rows")
        state = self.parts()
        folders = dict(state.folders) if state else {}
        self._note(folders | {part: (*folders.get(part, ()), name) for part in added})
        return added

    def replace(self, rows: DataFrame, also: Iterable[str] = (), kind: str = "rows") -> Parts:
        """Put ``rows`` in place of their partitions; those named in ``also`` end empty if no row is theirs."""
        name, written = self._write(rows, kind)
        state, gone = self.parts(), set(also)
        kept = {part: folders for part, folders in (state.folders if state else {}).items() if part not in gone}
        return self._note(kept | {part: (name,) for part in written})

    def replace_all(self, rows: DataFrame) -> Parts:
        """Put ``rows`` in place of the whole table."""
        name, written = self._write(rows, "rows")
        return self._note({part: (name,) for part in written})

    def restore(self, number: int) -> Parts:
        """Make an earlier state the newest one again; no data is copied."""
        state = self.parts(number)
        return self._note(state.folders)


def part_of(day) -> str:
    """The partition of a day; a null day has one too."""
    return f"{DAY}={'__HIVE_DEFAULT_PARTITION__' if day is None else day}"


def day_of(part: str) -> str | None:
    """The day of a partition, as ISO text."""
    day = part.removeprefix(f"{DAY}=")
    return None if day == "__HIVE_DEFAULT_PARTITION__" else day
