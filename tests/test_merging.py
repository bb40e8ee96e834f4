"""Upserts: replace by id, row identity with nulls, change feed, and the
partitioned table merge on disk."""

from datetime import date, datetime

import pytest

from keywatch.operators.cleaning import with_event_date
from keywatch.operators.merging import changed_posts, upsert_by_key, upsert_matches
from keywatch.schemas import ENRICHED_SCHEMA, POST_SCHEMA
from keywatch.session import new_run_dir
from keywatch.sources.store import create_or_upsert

T1 = datetime(2024, 1, 10, 12, 0)
T2 = datetime(2024, 1, 20, 12, 0)


def enriched(spark, rows):
    return spark.createDataFrame(rows, ENRICHED_SCHEMA)


def post(id_, created, content, source="s"):
    return (id_, source, None, None, None, None, created, [], content)


def posts(spark, rows):
    fields = ",".join(f"{f.name} {f.dataType.simpleString()}" for f in POST_SCHEMA.fields[:-1])
    return with_event_date(spark.createDataFrame(rows, fields))


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replace_post_drops_hits_that_no_longer_occur(spark):
    target = enriched(spark, [
        ("a", "s", "old", T1, "net", "phish", "low"),
        ("a", "s", "old", T1, "vuln", "exploit", "high"),
        ("b", "s", "keep", T1, None, None, None),
        ("b", "s", "keep", T1, None, None, None),
    ])
    source = enriched(spark, [("a", "s", "new", T1, None, None, None)])
    merged = upsert_matches(target, source)
    assert sorted_rows(merged) == sorted_rows(enriched(spark, [
        ("a", "s", "new", T1, None, None, None),
        ("b", "s", "keep", T1, None, None, None),
        ("b", "s", "keep", T1, None, None, None),
    ]))
    assert sorted_rows(upsert_matches(merged, source)) == sorted_rows(merged)


def test_keep_old_matches_null_identities(spark):
    target = enriched(spark, [
        ("a", "s", "old", T1, "net", "phish", "low"),
        ("a", "s", "old", T1, None, None, None),
        ("c", "s", "x", T1, "net", "phish", "low"),
    ])
    source = enriched(spark, [
        ("a", "s", "new", T1, None, None, None),
        ("a", "s", "new", T1, "vuln", "exploit", "high"),
    ])
    merged = upsert_matches(target, source, replace_post=False)
    expected = enriched(spark, [
        ("a", "s", "old", T1, "net", "phish", "low"),
        ("a", "s", "new", T1, None, None, None),
        ("a", "s", "new", T1, "vuln", "exploit", "high"),
        ("c", "s", "x", T1, "net", "phish", "low"),
    ])
    assert sorted_rows(merged) == sorted_rows(expected)
    assert sorted_rows(upsert_matches(merged, source, replace_post=False)) == sorted_rows(expected)


def test_changed_posts(spark):
    stored = posts(spark, [post("a", T1, "same"), post("b", T1, "before")])
    batch = posts(spark, [post("a", T1, "same"), post("b", T1, "after"), post("c", None, "new")])
    got = {r["id"]: r["change"] for r in changed_posts(batch, stored).collect()}
    assert got == {"b": "update", "c": "insert"}


def test_upsert_by_key_is_idempotent(spark):
    stored = posts(spark, [post("a", T1, "x"), post("b", T1, "y")])
    batch = posts(spark, [post("b", T2, "z")])
    once = upsert_by_key(stored, batch)
    assert sorted_rows(upsert_by_key(once, batch)) == sorted_rows(once)


def test_partitioned_upsert_moves_a_post_without_a_stale_copy(spark):
    run = new_run_dir(spark, "test_partitioned_upsert")
    table = f"{run}/posts"
    first = create_or_upsert(spark, table, posts(spark, [post("a", T1, "x"), post("b", T1, "y"), post("n", None, "z")]),
                             f"{run}/staging")
    assert first == {"rows": 3, "new": 3, "replaced": 0}
    # "a" moves from 10 January to 20 January; "n" gets a time, leaving the
    # null-date partition empty; "c" is new.
    batch = posts(spark, [post("a", T2, "x2"), post("n", T2, "z2"), post("c", T1, "w")])
    second = create_or_upsert(spark, table, batch, f"{run}/staging")
    assert second == {"rows": 3, "new": 1, "replaced": 2}
    table_rows = sorted_rows(spark.read.schema(POST_SCHEMA).parquet(table))
    got = {r[0]: (r[8], r[9]) for r in table_rows}
    assert got == {
        "a": ("x2", date(2024, 1, 20)),
        "b": ("y", date(2024, 1, 10)),
        "c": ("w", date(2024, 1, 10)),
        "n": ("z2", date(2024, 1, 20)),
    }
    third = create_or_upsert(spark, table, batch, f"{run}/staging")
    assert third["replaced"] == 3
    assert sorted_rows(spark.read.schema(POST_SCHEMA).parquet(table)) == table_rows


def test_partitioned_upsert_of_an_empty_batch_changes_nothing(spark):
    run = new_run_dir(spark, "test_empty_upsert")
    table = f"{run}/posts"
    create_or_upsert(spark, table, posts(spark, [post("a", T1, "x")]), f"{run}/staging")
    empty = posts(spark, [post("a", T1, "x")]).where("false")
    assert create_or_upsert(spark, table, empty, f"{run}/staging") == {"rows": 0, "new": 0, "replaced": 0}
    assert [r["id"] for r in spark.read.schema(POST_SCHEMA).parquet(table).collect()] == ["a"]


def test_creating_from_an_empty_batch(spark):
    run = new_run_dir(spark, "test_empty_create")
    empty = posts(spark, [post("a", T1, "x")]).where("false")
    assert create_or_upsert(spark, f"{run}/posts", empty, f"{run}/staging") == {"rows": 0, "new": 0, "replaced": 0}
    first = create_or_upsert(spark, f"{run}/posts", posts(spark, [post("a", T1, "x")]), f"{run}/staging")
    assert first == {"rows": 1, "new": 1, "replaced": 0}


@pytest.mark.parametrize("replace_post", [True, False])
def test_merging_fresh_enrichment_twice_changes_nothing(spark, tables_root, replace_post):
    from keywatch.plans.enrichment import enriched_posts
    from keywatch.sources.tables import read_table

    tables_dir = f"{tables_root}/odd"
    fresh = enriched_posts(spark, tables_dir)
    once = upsert_matches(read_table(spark, tables_dir, "hit_store"), fresh, replace_post=replace_post)
    twice = upsert_matches(once, fresh, replace_post=replace_post)
    assert sorted_rows(twice) == sorted_rows(once)
