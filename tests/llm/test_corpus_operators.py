"""Corpus operators on small made-up rows, against brute force where results are exact."""

import hashlib
import math
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keywatch.llm import (
    decontamination,
    embeddings,
    language,
    mixing,
    prefixes,
    quality,
    search,
    sharding,
    simhash,
    substrings,
    tokens,
    toxicity,
)
from keywatch.llm.tables import smallest_reached

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, lines int, size int"
VOCABULARY = [a + b for a in ("ba", "ne", "lo", "tri", "sko", "ul") for b in ("ra", "min", "dos", "ep", "va", "lit", "qu")]


def prose(seed: int, words: int) -> str:
    """Made-up text of the given length."""
    chosen = random.Random(seed).choices(VOCABULARY, k=words)
    return " ".join(word + ("\n" if at % 12 == 11 else "") for at, word in enumerate(chosen))


def rows():
    """Made-up documents: copies, shared passages, blank, null and very long texts, repeated rows, nulls everywhere."""
    texts = [prose(seed, 60) for seed in range(12)]
    texts += [texts[0], texts[1].replace("ra", "xa", 1), "intro " + texts[2] + " outro", texts[3][:200] + prose(50, 40)]
    texts += ["", " \n\t ", None, "one", "one two", prose(60, 30_000), "w " * 3000, "e" * 5000, texts[0]]
    found = [(at, text, "en" if at % 2 else "xx", f"s{at % 4}", 1, "f", 1, 1) for at, text in enumerate(texts)]
    return [*found, found[4], (100, None, None, None, None, None, None, None), (101, texts[5], None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(at, at % 2, at % 3 % 2) for at in range(20)] + [(3, None, None)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    item = prose(2, 60)[:150]
    return spark.createDataFrame([(1, item), (2, prose(99, 25)), (3, None), (None, "x"), (4, "tiny"), (1, item)], "item_id long, text string")


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def smallest_reachable(ids, near):
    found = dict.fromkeys(ids)
    for start in sorted(ids):
        queue = [start] if found[start] is None else []
        while queue:
            at = queue.pop()
            if found[at] is None:
                found[at] = start
                queue += [other for other in ids if found[other] is None and near(at, other)]
    return found


def test_simhash_groups_equal_brute_force(docs):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
        return sum(1 << bit for bit in range(64) if sum(value >> bit & 1 for value in hashes) * 2 > len(hashes))

    prints = {row[0]: fingerprint(row[1]) for row in rows()}
    groups = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    result = simhash.simhash_groups(docs).collect()
    assert len(result) == len(rows())
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in result} == {
        at: (f"{prints[at]:016x}", groups[at]) for at in prints
    }


def test_chained_fingerprints_form_one_group(spark):
    chain = [((1 << 3 * step) - 1, 100 - step) for step in range(20)] + [(0xFFFF << 40, 500)]
    links = simhash.near_links(spark.createDataFrame(chain, "fingerprint long, node long")).collect()
    groups = smallest_reachable([node for _, node in chain], lambda a, b: (a, b) in links or (b, a) in links)
    assert groups.pop(500) == 500 and set(groups.values()) == {81}


def test_passages_equal_brute_force(docs):
    seen, expected = {}, {}
    for doc_id, text in sorted({(row[0], row[1] or "") for row in rows()}):
        words = text.encode().split()
        covered = set()
        for start in range(len(words) - 19):
            if seen.setdefault(tuple(words[start : start + 20]), (doc_id, start)) != (doc_id, start):
                covered.update(range(start, start + 20))
        kept = b" ".join(word for at, word in enumerate(words) if at not in covered)
        expected[doc_id] = len(words), len(covered), hashlib.sha256(kept).hexdigest()
    result = substrings.keep_first_passages(docs).collect()
    assert len(result) == len(rows())
    assert {row.doc_id: (row.n_words, row.n_removed, row.kept_sha256) for row in result} == expected


def test_token_counts_equal_the_library(docs, spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["aaaaaaa  b", "don't <|endoftext|> stop", "naïve 日本 　 x", "a\r\n\n b", "12345 !!!??", "\x1c x\x85y"]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 900)), "doc_id long, text string"))
    encode = Tokenizer.from_file(path).encode
    texts = {row.doc_id: row.text or "" for row in table.collect()}
    for doc_id, row in by_id(tokens.count_tokens(table, path)).items():
        count = len(encode(texts[doc_id], add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (count, len(texts[doc_id].encode()), count > 512)


def test_mix_stays_within_targets(docs):
    result = mixing.taken_words(docs).collect()
    assert len(result) == len(rows()) and result == mixing.taken_words(docs).collect()
    assert all(row.taken <= 2 * row["size"] and row.target <= 2 * row.source_size for row in result)
    copies = sum(row.taken // row["size"] for row in result if row["size"])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("text RLIKE '[a-z]'").count() == copies


def test_mix_targets_share_the_excess(spark):
    docs = spark.createDataFrame([(at, "w " * 10, source) for at, source in enumerate("aab" * 40 + "c" * 600)], "doc_id long, text string, source string")
    targets = {row["size"] and row.source_size: row.target for row in mixing.taken_words(docs).collect()}
    # a stops at 1600 and b at 800; c gets what is left of 10800.
    assert targets == {800: 1600.0, 400: 800.0, 6000: 8400.0}


def test_language_with_a_short_reference_leaves_the_others_right():
    def made_up(letters, seed):
        return " ".join("".join(random.Random(seed * 1000 + at).choices(letters, k=5)) for at in range(300))

    known = {"aa": "aaabeilnor", "bb": "abeeeiknorz"}
    model = language.LanguageModel({name: made_up(letters, 1) for name, letters in known.items()} | {"rare": "one"})
    texts = [made_up(letters, seed)[:600] for letters in known.values() for seed in range(2, 12)]
    assert model.predict(texts)[0] == ["aa"] * 10 + ["bb"] * 10


def test_links_lead_to_the_smallest_node():
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(140)]
    near = set(links) | {(b, a) for a, b in links}
    expected = smallest_reachable(range(300), lambda a, b: (a, b) in near)
    nodes, smallest = smallest_reached(*np.array(links).T)
    assert dict(zip(nodes.tolist(), smallest.tolist())) == {at: to for at, to in expected.items() if at != to}


def test_benchmark_items_are_found_with_edits(spark, benchmark):
    item = prose(2, 60)[:150]
    edited = item[:40] + "X" + item[41:90] + item[93:]
    texts = [prose(7, 50) + edited + prose(8, 50), item.upper().replace(" ", "\n "), item[:90], prose(9, 300), None, ""]
    found = decontamination.benchmark_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert sorted((row.doc_id, row.item_id, row.edits) for row in found.collect()) == [(0, 1, 4), (1, 1, 0)]


def test_toxicity_is_learned_and_reads_clauses(spark):
    # Made-up documents; "gronk" stands for an insult.
    texts = [prose(at, 40) + (" you gronk. such gronk" if at % 3 == 0 else "") for at in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = spark.createDataFrame([(at, int(at % 3 == 0)) for at in range(300)], "doc_id long, toxic int")
    result = toxicity.toxicity_scores(docs, marks).collect()
    assert all(row.predicted == (row.doc_id % 3 == 0) for row in result) and any(row.held_out for row in result)
    grammar = toxicity.Grammar({"gronk": 3.0})
    assert grammar.score("you gronk") > grammar.score("a gronk") > grammar.score("he said gronk") > grammar.score("not a gronk") > 0
    assert grammar.score("they kill time") == 0 < grammar.score("i will kill you. you kill")


def test_toxicity_learns_from_all_labelled_texts(spark):
    # Made-up documents; "gronk" stands for an insult that only three of 32,000 labelled texts hold.
    rare = [at for at in range(40_000) if zlib.crc32(str(at).encode()) % 5][4000:25_000:10_000]
    text = F.concat(F.lit("text "), "doc_id", F.when(F.col("doc_id").isin(rare), " you gronk").otherwise(""))
    docs = spark.range(40_000).toDF("doc_id").withColumn("text", text)
    marks = docs.select("doc_id", F.col("text").contains("gronk").cast("int").alias("toxic"))
    scores = by_id(toxicity.toxicity_scores(docs, marks).where(F.col("doc_id").isin([*rare, 0])))
    assert all(scores[at].score > scores[0].score for at in rare)


def test_languages_are_told_apart(spark):
    other = str.maketrans("aeioulrn", "ouaieszt")
    texts = [(at, prose(at, 80) if at % 2 else prose(at, 80).translate(other), "aa" if at % 2 else "bb") for at in range(60)]
    docs = spark.createDataFrame([*texts, (90, None, "aa"), (91, "12 !", None)], "doc_id long, text string, lang string")
    result = by_id(language.identify_languages(docs))
    assert all(result[at].lang_pred == lang and result[at].score > 0.5 for at, _, lang in texts)
    assert result[90].lang_pred == result[91].lang_pred == "und"


def test_quality_follows_text_and_site(spark):
    junk = lambda at: " ".join(word + "###" for word in prose(at, 40).split())
    texts = [(at, junk(at) if at % 4 == 0 else prose(at, 40), f"s{at % 4}", "en") for at in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, lang string")
    marks = spark.createDataFrame([(at, int(at % 4 != 0)) for at in range(200)], "doc_id long, quality int")
    result = quality.score_quality(docs, marks).collect()
    assert len(result) == 200 and all(row.good == (row.doc_id % 4 != 0) for row in result)


def test_embeddings_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(300, 16))
    vectors = np.concatenate([base, base[:100] + draw.normal(size=(100, 16)) * 0.1, base[:20], base[:1].repeat(30, 0)])
    bad = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    table = [(at, vector) for at, vector in enumerate([*vectors.tolist(), *bad])]
    result = {row.vec_id: row for row in embeddings.link_embeddings(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    groups = smallest_reachable(list(range(len(vectors))), lambda a, b: linked[a, b])
    found = sum(result[at].n_links for at in range(len(vectors)))
    assert len(result) == len(table) and 0.95 * (linked.sum() - len(vectors)) <= found <= linked.sum() - len(vectors)
    assert np.mean([result[at].component_id == groups[at] for at in groups]) > 0.95
    assert all(result[at].n_links == 0 and result[at].kept for at in range(len(vectors), len(table)))


def test_links_across_many_clusters_count_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "SHARD_VECTORS", 100)
    draw = np.random.default_rng(7)  # made-up vectors, half of them in isolated pairs
    base = draw.normal(size=(1000, 16))
    vectors = np.concatenate([base, base[:500] + draw.normal(size=(500, 16)) * 0.25])
    table = [(at, vector) for at, vector in enumerate([*vectors.tolist(), [1.0, 2.0], [1.0, 2.0]])]
    result = {row.vec_id: row for row in embeddings.link_embeddings(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    found = np.array([result[at].n_links for at in range(len(unit))])
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.95 * linked.sum() > 300
    alone = [(a, b) for a, b in np.argwhere(linked) if linked[a].sum() == linked[b].sum() == 1]
    assert all(found[a] == found[b] for a, b in alone)
    assert [(result[at].n_links, result[at].kept) for at in (1500, 1501)] == [(0, True)] * 2


def test_search_equals_brute_force(spark):
    chance = random.Random(3)  # made-up texts of common and rare words, with copies, so that scores tie
    texts = [" ".join(chance.choices(VOCABULARY, range(1, len(VOCABULARY) + 1), k=chance.choice([3, 20, 80]))) for _ in range(400)]
    texts += [*texts[:30], None, "", "...", "Ünï-CÖDE x2", texts[0].upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    items = {at: text for at, text in enumerate([*texts[:25], f"{VOCABULARY[0]} " * 9, "ünï", "x2; CÖDE", "unknown", "", None])}
    table = spark.createDataFrame([*items.items(), *items.items()], "item_id long, text string")

    def bag(text):
        return Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda hit: hit[0].lower(), text or "")))

    bags = [bag(text) for text in texts]
    documents, length = sum(map(bool, bags)), sum(found.total() for found in bags)
    expected = set()
    for item_id, item in items.items():
        scores = []
        for doc_id, found in enumerate(bags):
            score, longer = 0, 25 + 75 * found.total() * documents // length
            for term, times in bag(item).items():
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(term in other for other in bags) + 1)))
                score += times * weight * (10**9 * found[term] // (1000 * found[term] + 8 * longer)) if found[term] else 0
            scores += [(-score, doc_id)] if score > 0 else []
        expected |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:10], 1)}
    result = [tuple(row) for row in search.search_documents(docs, table).collect()]
    assert len(result) == len(expected) and set(result) == expected


def test_shards_have_exact_sizes_and_gapless_slots(spark):
    docs = spark.createDataFrame([(at % 900 or None, f"t{at}", "old") for at in range(1003)], "doc_id long, text string, slot string")
    result = sharding.shuffle_into_shards(docs.repartition(7), 8).collect()
    assert sorted(row.text for row in result) == sorted(f"t{at}" for at in range(1003))
    slots = defaultdict(list)
    for row in result:
        slots[row.shard].append(row.slot)
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_communication_matrix_is_exact_and_fair():
    starts, sizes = np.array([0, 4, 4, 9, 12]), np.array([6, 3, 3])
    drawn = []
    for seed in range(3000):
        matrix = np.array([sharding.matrix_row(starts, sizes, part, seed) for part in range(4)])
        assert (matrix.sum(axis=0) == sizes).all() and (matrix.sum(axis=1) == np.diff(starts)).all() and matrix.min() >= 0
        drawn.append(matrix[0])
    assert np.allclose(np.mean(drawn, axis=0), [2, 1, 1], atol=0.06)
    # The variance of a hypergeometric number: 4 draws from 6 and 6.
    assert abs(np.var([row[0] for row in drawn]) - 4 * 0.25 * 8 / 11) < 0.06


def test_large_hypergeometric_numbers():
    draws = [sharding.draw_good(np.random.default_rng(seed), 3 * 10**9, 10**9, 1000) for seed in range(400)]
    assert abs(np.mean(draws) - 750) < 3 and abs(np.std(draws) - 13.7) < 2
    assert sharding.draw_good(np.random.default_rng(1), 3 * 10**9, 0, 10**9) == 10**9


def test_prefix_trie(spark):
    # Made-up chat turns; one letter stands for a turn.
    talks = {1: "abc", 2: "abd", 3: "a", 4: "", 5: "abc", 6: "xyzxyzxyzxyzxyzxyz", 7: "abcdefghij", 9: "abc"}
    turns = [(at, place, "user" if place % 2 else None, turn * 3) for at, talk in talks.items() for place, turn in enumerate(talk)]
    turns += [(8, None, None, None), (8, 4, "user", "late"), (None, 1, "user", "lost")]
    schema = "conv_id long, turn long, role string, text string"
    table = spark.createDataFrame(turns, schema).withColumn("depth", F.lit("other"))
    result = {(row.conv_id, row.depth): row for row in prefixes.prefix_trie(table, spark.range(1, 10).toDF("conv_id")).collect()}
    assert len(result) == 1 + 18 + 10 + 1 + 2
    root, shared, last = result[1, 0], result[1, 3], result[6, 18]
    assert (root.parent_conv_id, root.n_convs, root.n_children, root.n_leaves) == (None, 9, 3, 4)
    assert root.saved_tokens == 3 * (5 + 4 + 3) and result[2, 3].parent_conv_id == 1
    assert (shared.n_convs, shared.n_children, shared.n_leaves, shared.saved_tokens) == (4, 1, 1, 9)
    assert shared.ends_sha256 == hashlib.sha256(b"1,5,9").hexdigest() and root.ends_sha256 == hashlib.sha256(b"4").hexdigest()
    assert (last.parent_conv_id, last.n_convs, last.n_leaves, last.saved_tokens) == (6, 1, 1, 0)
    assert prefixes.prefix_trie(table.limit(0)).count() == 0
