"""Tests for partition sizing in the box contents audit."""

from orderflow import session
from orderflow.quality.boxes import audit_box_contents
from orderflow.session import session_settings
from tests.support import assert_matches_definition, write_export

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Simulate large tables: AQE coalesces partitions up to the advisory size instead of stopping at one per core.
COALESCE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    ADVISORY_PARTITION_SIZE_KEY: "64m",
}


def test_audit_does_not_coalesce_into_few_large_partitions(
    spark, tmp_path, monkeypatch
):
    order_ids = range(1, 501)
    tables = {
        "delivery": [{"placed_order_id": n} for n in order_ids],
        "box": [{"delivery_id": n} for n in order_ids],
        "order_item": [
            {"placed_order_id": n, "item_id": item_id}
            for n in order_ids
            for item_id in range(6)
        ],
        "item_in_box": [
            {"box_id": n, "item_id": item_id}
            for n in order_ids
            for item_id in range(5 + n % 3)
        ],
    }
    shop = write_export(tmp_path, tables)
    sc = spark.sparkContext
    monkeypatch.setattr(session, "SMALL_TASK_BYTES", 1_000, raising=False)
    sc.setLocalProperty("spark.jobGroup.id", shop)
    try:
        with session_settings(spark, COALESCE_CONF):
            assert_matches_definition(
                "audit_box_contents", audit_box_contents(spark, shop), shop
            )
            assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "64m"
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(shop)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(
            stage.numTasks
            for stage in filter(None, map(tracker.getStageInfo, stage_ids))
        )
        >= 16
    )
