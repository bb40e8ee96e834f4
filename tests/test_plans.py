"""Physical plans: each post is matched once, reports never shuffle post
text, filters and column pruning reach the scan, and the newest hit per
category is limited before its shuffle."""

import contextlib
import io
import re

from keywatch.plans import enrichment, reports


def formatted(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def exchange_inputs(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", plan)


def matching_steps(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.M))


def test_enrichment_matches_once_without_a_shuffle(spark, tables_root):
    plan = formatted(enrichment.enrich_posts_batch(spark, f"{tables_root}/sf0.01"))
    assert matching_steps(plan) == 1
    assert "Exchange" not in plan


def test_merges_match_each_post_once(spark, tables_root):
    from keywatch.operators.merging import upsert_matches
    from keywatch.sources.tables import read_table
    from keywatch.streaming.enrichment import newest_versions

    stored, hits = (read_table(spark, f"{tables_root}/sf0.01", name) for name in ("post_store", "hit_store"))
    fresh = enrichment.enriched_posts(spark, f"{tables_root}/sf0.01")
    assert matching_steps(formatted(upsert_matches(hits, fresh, posts=stored))) == 1
    assert matching_steps(formatted(newest_versions(fresh.selectExpr("*", "1 AS load_seq")))) == 1


def test_report_shuffles_carry_no_text(spark, tables_root):
    for df in [
        reports.daily_threat_counts_from_posts(spark, f"{tables_root}/sf0.01"),
        reports.daily_threat_ratio_from_posts(spark, f"{tables_root}/sf0.01"),
        reports.daily_threat_counts(spark, f"{tables_root}/sf0.01"),
    ]:
        plan = formatted(df)
        inputs = exchange_inputs(plan)
        assert inputs and not any("content" in i for i in inputs)


def test_stored_report_prunes_and_pushes_down(spark, tables_root):
    plan = formatted(reports.daily_threat_counts(spark, f"{tables_root}/sf0.01"))
    assert "PushedFilters: [IsNotNull(category)]" in plan
    assert "content" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_latest_hit_is_limited_before_the_shuffle(spark, tables_root):
    plan = formatted(reports.latest_hit_per_category(spark, f"{tables_root}/sf0.01"))
    assert plan.count("WindowGroupLimit") >= 2
    assert "GreaterThanOrEqual(created_at_utc" in plan


def test_upsert_leaves_untouched_dates_alone(spark):
    from datetime import datetime
    from glob import glob

    from keywatch.operators.cleaning import with_event_date
    from keywatch.session import new_run_dir
    from keywatch.sources.store import create_or_upsert, write_partitioned

    rows = [(f"p{i}", "s", None, None, None, None, datetime(2024, 1, 1 + i % 20), [], "x") for i in range(40)]
    fields = "id string, source string, author string, article_url string, title string, " \
             "short_description string, created_at_utc timestamp, tags array<string>, content string"
    run = new_run_dir(spark, "test_upsert_dates")
    write_partitioned(with_event_date(spark.createDataFrame(rows, fields)), f"{run}/posts")
    before = set(glob(f"{run}/posts/*/*.parquet"))
    changed = [(*rows[2][:8], "new")]
    create_or_upsert(spark, f"{run}/posts", with_event_date(spark.createDataFrame(changed, fields)), f"{run}/staging")
    gone = before - set(glob(f"{run}/posts/*/*.parquet"))
    assert gone and all("event_date=2024-01-03" in path for path in gone)
    assert {r.content for r in spark.read.parquet(f"{run}/posts").where("id = 'p2'").collect()} == {"new"}


def test_each_article_page_is_parsed_once(spark, tables_root):
    from keywatch.plans import collection

    plan = formatted(collection.collect_article_api(spark, f"{tables_root}/sf0.01"))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.M)) == 1
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,articlehub)]" in plan
