"""Connected components of document links, by contracting stars in parallel."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import keep

LINKS = "a long, b long"


class Forest:
    """Union-find over ids; the smallest id of each tree is its root."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, node: int) -> int:
        parent = self.parent
        top = node
        while (above := parent.get(top, top)) != top:
            top = above
        while (above := parent.get(node, node)) != top:
            parent[node], node = top, above
        return top

    def join(self, a: int, b: int) -> bool:
        """Connect two ids; false if they were connected already."""
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def link_batch(a, b) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by stars around its trees' smallest ids."""
    for batch in batches:
        forest = Forest()
        for a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            forest.join(a, b)
        nodes = list(forest.parent)
        yield link_batch(nodes, [forest.root(n) for n in nodes])


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every id in ``links`` (``a, b``) but the components' smallest.

    Each round connects every id's neighbours with the smallest of them, first the larger ones
    and then the smaller ones, until each component is one star (large-star and small-star). Links
    are contracted in the tasks that hold them first, so a long list of copies costs little.
    """
    links = keep(links.where("a != b").mapInArrow(_contract, LINKS).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        smaller = joined.select("a", F.col("least").alias("b")).unionByName(joined.select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = keep(smaller.where("a != b").mapInArrow(_contract, LINKS).distinct(), "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, dtype="<u8").tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype="<u8")
