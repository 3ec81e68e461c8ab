from pyspark.sql import functions as F

from ledgerflow.llm.shards import in_shards


def test_each_shard_has_a_task_of_its_own(spark):
    # Ids in gaps, one of them in many rows, and a few rows with most of the bytes.
    rows = [(i * 7, 1000 if 500 <= i < 520 else 1) for i in range(2000)] + [(7, 1)] * 150 + [(None, 1)] * 3
    docs = spark.createDataFrame(rows, "id long, bytes long")
    placed = in_shards(docs, docs, "id", 100, 3000, []).withColumn("task", F.spark_partition_id())
    found = placed.groupBy("shard").agg(F.countDistinct("task"), F.min("task"), F.count("*"), F.sum("bytes"), F.min("id"), F.max("id")).orderBy("shard").collect()
    assert [r[0] for r in found] == list(range(len(found))) and len({r[2] for r in found}) == len(found) > 25
    assert all(r[1] == 1 for r in found) and sum(r[3] for r in found) == len(rows)
    assert all(r[3] <= 100 and r[4] <= 3000 for r in found[2:])
    assert all(a[6] < b[5] for a, b in zip(found, found[1:]))
    again = in_shards(docs.repartition(5), docs.repartition(3), "id", 100, 3000, []).groupBy("shard").count().collect()
    assert sorted((r[0], r[1]) for r in again) == [(r[0], r[3]) for r in found]
