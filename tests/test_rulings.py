"""Test that large components of linked IDs are partitioned and resolve the same as small ones."""

from random import Random

from pyspark.sql import functions as F

from tallyhouse.edits import rulings
from tallyhouse.edits.rulings import CHANGED, REMOVED, SENT, resolve_key_changes
from tests.support import create_dataframe, rows_of, override_spark_conf

EVENT_SCHEMA = (
    "component string, id string, time long, kind int, number long, new_id string"
)


def test_hot_key_requests_are_distributed_across_partitions(spark, at_scale):
    requests = spark.range(40_000).selectExpr(
        "'g'", "'hot'", "1L", f"{CHANGED}", "id", "'n' || id"
    )
    events = create_dataframe(
        spark, EVENT_SCHEMA, [("g", "hot", 0, SENT, 0, None)]
    ).union(requests)
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        resolved = resolve_key_changes(events)
        outcomes = set(rows_of(resolved.groupBy("refusal", "final_id").count()))
        partition_sizes = resolved.groupBy(F.spark_partition_id()).count().collect()
    assert outcomes == {(None, "n0", 1), ("unknown_id", None, 39_999)}
    assert max(row["count"] for row in partition_sizes) <= 20_000


def test_chunked_resolution_matches_sequential_resolution(spark, monkeypatch):
    rng = Random(0)
    rows = [("small", "x", 0, SENT, 0, None), ("small", "x", 1, CHANGED, 1000, "y")]
    for event_number in range(150):
        event_type = rng.choice([SENT, SENT, REMOVED, CHANGED, CHANGED, CHANGED])
        current_id, new_id = rng.choices("abcdefghijkl", k=2)
        rows.append(
            (
                "g",
                current_id,
                rng.randrange(40),
                event_type,
                event_number,
                new_id if event_type == CHANGED else None,
            )
        )
    events = create_dataframe(spark, EVENT_SCHEMA, rows)
    expected = rows_of(resolve_key_changes(events))
    assert all(any(column) for column in zip(*expected))
    monkeypatch.setattr(rulings, "EVENTS_TOGETHER", 16)
    assert rows_of(resolve_key_changes(events)) == expected
