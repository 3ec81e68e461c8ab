"""Tables and state that change in one step, for jobs that may be stopped and replayed.

New data is written to a folder of its own. A small file that names the current folders is then
replaced, so readers see either the old state or the new one. It also holds the number of the last
batch that was added, by which a replayed batch is recognised.
"""

from __future__ import annotations

import json
import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

CURRENT = "current.json"


def exists(path: str) -> bool:
    store, place = fs.FileSystem.from_uri(path)
    return store.get_file_info(place).type != fs.FileType.NotFound


def publish_folder(staged: str, target: str) -> None:
    """Give a finished folder its name, under which readers look for it."""
    store, source = fs.FileSystem.from_uri(staged)
    place = fs.FileSystem.from_uri(target)[1]
    store.create_dir(place.rsplit("/", 1)[0], recursive=True)
    store.move(source, place)


def read_state(folder: str) -> dict:
    """What was last stored by :func:`write_state`, or nothing."""
    store, place = fs.FileSystem.from_uri(f"{folder}/{CURRENT}")
    if store.get_file_info(place).type == fs.FileType.NotFound:
        return {}
    with store.open_input_stream(place) as file:
        return json.loads(file.read())


def write_state(folder: str, state: dict) -> None:
    store, place = fs.FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)
    unfinished = f"{place}/.{CURRENT}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as file:
        file.write(json.dumps(state).encode())
    store.move(unfinished, f"{place}/{CURRENT}")


def delete_folder(path: str) -> None:
    """Delete a folder that the caller itself has made."""
    store, place = fs.FileSystem.from_uri(path)
    store.delete_dir(place)


class DayTable:
    """A Parquet table by day. Days are replaced together; all others stay as they are.

    ``day`` tells a row's day by its columns; it must never be null.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, day: Column) -> None:
        self.spark, self.folder, self.schema, self.day = spark, folder, schema, day
        self.made: set[str] = set()
        self.replaced: set[str] = set()

    def read(self, days: list[str] | None = None) -> DataFrame:
        """The current rows, of some days or of all."""
        current = read_state(self.folder).get("days", {})
        paths = [f"{self.folder}/{part}/day={day}" for day, part in current.items() if days is None or day in days]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _replace(self, rows: DataFrame, version: int, replaced: list[str]) -> None:
        """Put ``rows`` in place of all rows of the ``replaced`` days; a day that gets none is gone."""
        part = f"data/{version}-{uuid.uuid4().hex[:8]}"
        rows.select(*self.schema.names, self.day.cast("string").alias("day")).write.partitionBy("day").parquet(f"{self.folder}/{part}")
        store, place = fs.FileSystem.from_uri(f"{self.folder}/{part}")
        written = [i.base_name.removeprefix("day=") for i in store.get_file_info(fs.FileSelector(place)) if i.base_name.startswith("day=")]
        others = {day: at for day, at in read_state(self.folder).get("days", {}).items() if day not in replaced}
        days = others | dict.fromkeys(written, part)
        write_state(self.folder, {"version": version, "days": days})
        self.made.add(part)
        self._clear(set(days.values()))

    def _clear(self, current: set[str]) -> None:
        """Delete folders of this run that the last two states don't name; readers may still be at the one before."""
        for part in self.replaced - current:
            delete_folder(f"{self.folder}/{part}")
            self.made.discard(part)
        self.replaced = self.made - current

    def merge(
        self, rows: DataFrame, keys: list[str], version: int | None = None, update: bool = True, deleted: Column | None = None
    ) -> None:
        """Add ``rows``; of equal ``keys``, the new row stays, or the old one without ``update``.

        Rows for which ``deleted`` holds aren't added; they only remove the old row with their keys.

        Only the days of ``rows`` are read and written. A version that was merged before, or one
        before it, changes nothing. Without a version, each merge is a new one.
        """
        last = read_state(self.folder).get("version", -1)
        if version is not None and version <= last:
            return
        days = [r[0] for r in rows.select(self.day.cast("string")).distinct().collect()]
        if days:
            old = self.read(days)
            if update:
                old = old.join(rows.select(*keys), keys, "left_anti")
                rows = rows if deleted is None else rows.where(~deleted)
            else:
                rows = rows.join(old.select(*keys), keys, "left_anti")
            self._replace(old.select(*self.schema.names).unionByName(rows.select(*self.schema.names)), last + 1 if version is None else version, days)
