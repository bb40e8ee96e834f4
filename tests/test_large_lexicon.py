"""Large lexicons with overlapping patterns, in batch and as a stream."""

import random

from keywatch.operators import enrichment
from keywatch.schemas import LEXICON_SCHEMA


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_automaton_with_many_overlapping_patterns(spark):
    rng = random.Random(11)
    alphabet = "abcÉé "
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 30))) for _ in range(60)] + [None, ""]
    patterns = {"".join(rng.choice(alphabet) for _ in range(rng.randint(1, 4))) for _ in range(300)}
    entries = [(f"c{i % 7}", p, None if i % 5 == 0 else "low") for i, p in enumerate(sorted(patterns))]
    entries += [("dup", "ab", "high"), ("dup", "ab", "high")]
    posts = spark.createDataFrame(
        [(f"p{i}", "s", t, None) for i, t in enumerate(texts)],
        "id string, source string, content string, created_at_utc timestamp",
    )
    lexicon = spark.createDataFrame(entries, LEXICON_SCHEMA)
    expected = []
    for i, text in enumerate(texts):
        hits = [(c, p, s) for c, p, s in set(entries) if text and p.lower() in text.lower()]
        expected += [(f"p{i}", "s", text, None, *hit) for hit in hits or [(None, None, None)]]
    assert sorted_rows(enrichment.enrich(posts, lexicon, True)) == sorted(expected, key=repr)


def test_stream_with_a_large_lexicon_equals_batch(spark):
    from keywatch.schemas import POST_SCHEMA
    from keywatch.session import new_run_dir
    from keywatch.streaming.common import read_file_stream, run_to_end, start_batches
    from keywatch.streaming.enrichment import enriched_stream

    rng = random.Random(5)
    entries = [(f"c{i % 9}", f"w{i}x", "low") for i in range(2100)]
    texts = [" ".join(f"w{rng.randint(0, 2500)}x" for _ in range(rng.randint(0, 6))) for _ in range(40)]
    posts = spark.createDataFrame(
        [(f"p{i}", "s", None, None, None, None, None, [], t, None) for i, t in enumerate(texts)], POST_SCHEMA
    )
    lexicon = spark.createDataFrame(entries, LEXICON_SCHEMA)
    run = new_run_dir(spark, "test_large_lexicon_stream")
    posts.write.parquet(f"{run}/posts")
    collected = []
    stream = enriched_stream(read_file_stream(spark, f"{run}/posts", POST_SCHEMA), lexicon)
    run_to_end(start_batches(stream, lambda df, _: collected.extend(tuple(r) for r in df.collect()), f"{run}/ck"))
    assert sorted(collected, key=repr) == sorted_rows(enrichment.enrich(posts, lexicon))
