"""Range-partitioned shards with the same bounds on every run, and files published whole."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ids sampled for the shards' bounds, at most about this many whatever the table's size.
SAMPLED_IDS = 100_000


def _range_of(bounds: np.ndarray):
    """A function of an id column: the number of the range between ``bounds`` that an id is in."""

    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, values.to_numpy(), "right"))

    return lambda ids: F.when(ids.isNull(), F.lit(0)).otherwise(place(F.coalesce(ids, F.lit(0))))


def in_shards(rows: DataFrame, sizes: DataFrame, id_col: str, shard_rows: int, shard_bytes: int, order: list[str]) -> DataFrame:
    """``rows`` with column ``shard``, one task for each shard, sorted by id and ``order``.

    Shards are ranges of ids that end before they have more than ``shard_rows`` rows of ``sizes``
    or more than ``shard_bytes`` in its column ``bytes``. They are made of small ranges between
    ids picked by hash, so equal tables always give equal shards; only one small range, or the
    rows of one id, can exceed the limits. Null ids go to the first shard.
    """
    total = sizes.count()
    step = max(1, shard_rows // 100, total // SAMPLED_IDS)
    picked = sizes.where(F.pmod(F.xxhash64(id_col), F.lit(step)) == 0).select(id_col).where(F.col(id_col).isNotNull()).distinct()
    sample = np.sort(np.array([r[0] for r in picked.collect()], dtype=np.int64))
    parts = sizes.groupBy(_range_of(sample)(F.col(id_col)).alias("part")).agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    bounds, held_rows, held_bytes = [], 0, 0
    for part, n, size in sorted(tuple(r) for r in parts.collect()):
        if held_rows and (held_rows + n > shard_rows or held_bytes + size > shard_bytes):
            bounds.append(sample[part - 1])
            held_rows, held_bytes = 0, 0
        held_rows, held_bytes = held_rows + n, held_bytes + size
    sharded = rows.withColumn("shard", _range_of(np.array(bounds, dtype=np.int64))(F.col(id_col)))
    return sharded.repartitionById(len(bounds) + 1, F.col("shard")).sortWithinPartitions("shard", id_col, *order)


@contextmanager
def published(folder: str, name: str) -> Iterator:
    """A stream to a file that gets its name only when it is complete.

    A task that runs twice writes the same file twice, each under a temporary name of its own.
    """
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    unfinished = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished) as out:
        yield out
    store.move(unfinished, f"{path}/{name}")


def open_file(folder: str, name: str):
    """A published file, for reading at any position."""
    store, path = fs.FileSystem.from_uri(folder)
    return store.open_input_file(f"{path}/{name}")
