"""Foreign key lookups against a large parent table use all shuffle partitions, however well the keys compress."""

import pytest

from orderflow.operators.integrity import find_missing_parents
from orderflow.quality.constraints import audit_side_tables
from orderflow.schema import ITEM_IN_BOX
from orderflow.session import session_settings, get_shuffle_partitions
from orderflow.sources.shop import open_shop
from tests.support import (
    assert_matches_definition,
    collect_plan_metrics,
    collect_sorted_tuples,
    write_export,
)


@pytest.fixture
def many_boxes(spark, tmp_path):
    box_items = [{"box_id": n} for n in [*range(1, 5_002), 5_001, None]]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        yield write_export(
            tmp_path,
            {"box": [{}] * 5_000 + [{"id": 1}, {"id": None}], "item_in_box": box_items},
        )


def test_large_parent_lookup_uses_all_shuffle_partitions(spark, many_boxes):
    missing_df = find_missing_parents(
        open_shop(spark, many_boxes), ITEM_IN_BOX, ITEM_IN_BOX["box_id"]
    )
    assert collect_sorted_tuples(missing_df) == [("item_in_box", "box_id", 5_001, 2)]
    assert missing_df.rdd.getNumPartitions() == get_shuffle_partitions(spark)


def test_side_table_audit_does_not_coalesce_box_id_partitions(spark, many_boxes):
    audit_df = audit_side_tables(spark, many_boxes)
    nodes = [node for node, _ in collect_plan_metrics(audit_df)]
    shuffle_readers = [
        reader
        for reader, node in zip(nodes, nodes[1:])
        if node.startswith("Exchange hashpartitioning(box_id")
    ]
    assert shuffle_readers and not any(
        "coalesced" in reader for reader in shuffle_readers
    )
    assert_matches_definition("audit_side_tables", audit_df, many_boxes)
