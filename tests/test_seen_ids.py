"""The stored index of published ids: right answers from as few buckets as possible."""

from __future__ import annotations

from feedlens.streaming import seen


def ids(spark, *ranges):
    return spark.createDataFrame([(f"id{i}",) for numbers in ranges for i in numbers], "id string")


def found(frame, folder, before=9):
    return sorted(int(r.id[2:]) for r in seen.seen_among(frame, folder, before, 100).collect())


def test_only_buckets_that_may_hold_an_id_are_read(spark, tmp_path):
    folder = str(tmp_path / "seen")
    seen.add_generation(ids(spark, range(2000), range(50)), folder, 0, 100)
    seen.add_generation(ids(spark, range(5000, 5300)), folder, 4, 100)
    assert seen.generations(spark, folder) == [0, 4]
    assert found(ids(spark, range(1990, 2400), range(5298, 5400), [3, 3]), folder) == [3, *range(1990, 2000), 5298, 5299]
    assert found(ids(spark, [3, 5000]), folder, before=4) == [3]
    buckets = sorted((tmp_path / "seen" / "ids" / "generation=0").glob("bucket=*"))
    assert len(buckets) == 21
    (mine,) = [b for b in buckets if spark.read.parquet(str(b)).where("id = 'id3'").count()]
    for other in set(buckets) - {mine}:
        for file in other.glob("*.parquet"):
            file.write_bytes(b"no Parquet file any more")
    assert found(ids(spark, [3]), folder) == [3]


def test_repeated_and_empty_generations(spark, tmp_path):
    folder = str(tmp_path / "seen")
    seen.add_generation(ids(spark, []), folder, 0, 100)
    assert found(ids(spark, [1]), folder) == []
    for _ in range(2):
        seen.add_generation(ids(spark, [1, 2]), folder, 1, 100)
    assert found(ids(spark, [1, 3]), folder) == [1]
