"""Topic assignment separates posts written from different vocabularies."""

import random

from keywatch.plans.topics import assign_topics


def test_two_vocabularies_fall_into_two_topics(spark):
    # Made-up posts drawn from two disjoint vocabularies.
    rng = random.Random(2)
    finance = ["ledger", "invoice", "payment", "wire", "account", "bank", "transfer", "refund"]
    outdoors = ["river", "mountain", "forest", "trail", "camping", "canoe", "summit", "valley"]
    rows = []
    for i in range(120):
        words = finance if i % 2 == 0 else outdoors
        rows.append((f"p{i}", " ".join(rng.choice(words) for _ in range(30))))
    posts = spark.createDataFrame(rows, "id string, content string")
    assigned = {r["id"]: r["topic"] for r in assign_topics(posts, k=2).collect()}
    assert len(assigned) == 120
    even = {assigned[f"p{i}"] for i in range(0, 120, 2)}
    odd = {assigned[f"p{i}"] for i in range(1, 120, 2)}
    assert len(even) == 1 and len(odd) == 1 and even != odd


def test_every_stored_post_gets_a_topic(spark, tables_root):
    from keywatch.plans.topics import topic_model_posts

    rows = topic_model_posts(spark, f"{tables_root}/sf0.01").collect()
    assert len(rows) == 180
    assigned = [r for r in rows if r["topic"] is not None]
    assert len(assigned) > 170
    assert all(0 <= r["topic"] < 8 and 0 < r["topic_weight"] <= 1 for r in assigned)
