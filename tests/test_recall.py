"""Recall jobs with a lasting history, a released model and a split in time."""

import json
import math
import os
import random

import pytest

from kestrel.plans import recommend


def test_similar_items_find_near_pairs_at_a_linear_cost(spark):
    rng = random.Random(3)
    # made-up vectors: scattered items, some with a near partner, and a dense region of 300
    points = [[rng.gauss(0, 40) for _ in range(6)] for _ in range(300)]
    points += [[x + rng.uniform(-0.3, 0.3) for x in p] for p in points[:100]]
    points += [[500 + rng.gauss(0, 0.1) for _ in range(6)] for _ in range(300)]
    vectors = spark.createDataFrame(list(enumerate(points)), "item_id bigint, vector array<double>")
    found = {(r["item_id"], r["other_id"]): r["distance"] for r in recommend.similar_item_pairs(vectors).collect()}
    for (a, b), distance in found.items():
        assert a != b and (b, a) in found and abs(distance - math.dist(points[a], points[b])) < 1e-6
    near = {(a, b) for a in range(400) for b in range(400) if a != b and math.dist(points[a], points[b]) < 1}
    assert near and near <= found.keys()
    dense = [pair for pair in found if pair[0] >= 400]
    assert 300 * 16 <= len(dense) < 300 * 2 * 8 * 16  # every item has its nearest few, not all others


def test_features_extend_an_earlier_store(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    # made-up earlier store: one key that is published again, one that isn't
    item = spark.read.parquet(os.path.join(data_dir, "item_info.parquet")).first()["id"]
    path = os.path.join(spark.sparkContext.getCheckpointDir(), "earlier-features")
    spark.createDataFrame([("item", str(item), 1, "{}", 1), ("item", "gone", 1, "{}", 1)],
                          "kind string, key string, width int, slots string, version int").write.parquet(path)
    store = {(r["kind"], r["key"]): r for r in recommend.publish_features(spark, data_dir, path, 2).collect()}
    assert store["item", "gone"]["version"] == 1 and store["item", str(item)]["version"] == 2
    widths = {kind: {r["width"] for (k, _), r in store.items() if k == kind and r["version"] == 2}
              for kind in ("item", "viewer_item")}
    assert len(widths["item"]) == len(widths["viewer_item"]) == 1
    slots = json.loads(store["item", str(item)]["slots"])
    assert slots and all(0 <= int(i) < max(widths["item"]) and x for i, x in slots.items())
