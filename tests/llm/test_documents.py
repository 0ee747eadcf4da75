"""Document operators on small texts made up for the tests, odd rows included."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetspark.llm import decontamination, importance, language, minhash, mixing, ngram_model, toxicity, words
from fleetspark.llm.tables import connected_groups, ranked

SCHEMA = "doc_id long, text string, lang string, source string, size int, target string"
ITEM = "the quick brown fox jumps over the lazy dog while nine wizards brew tea in kyoto"


def prose(seed: int, count: int = 120, letters: str = "aeiourstln") -> str:
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(letters, k=chance.randint(2, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, blank, null and long texts; size and target clash with the operators' names."""
    near = prose(1).split()
    near[60] = "changed"
    texts = [prose(1), prose(1), " ".join(near), prose(2), "", None, " \t\n", "two words", "Two  WORDS", "x" * 70_000,
             f"{prose(3)} {ITEM.upper()} {prose(4)}", prose(5, 20_000), ITEM.replace("lazy", "lzy")]
    return spark.createDataFrame([(10 + k, text, "xx", None if k % 3 else "s", 1, "t")
                                  for k, text in enumerate(texts)], SCHEMA)


def test_word_hashes_follow_the_words():
    texts = ["The  cat\tsat", "", None, "THE end\x0b x", "é à", "a" * 9000 + " the", " lead trail "]
    hashes, bounds = words.word_hashes(pa.array(texts))
    names: dict[str, int] = {}
    for k, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        assert len(found) == bounds[k + 1] - bounds[k]
        for word, value in zip(found, hashes[bounds[k]:bounds[k + 1]]):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_ranks_and_groups(spark):
    rows = ranked(spark.range(100).repartition(7), F.desc("id")).collect()
    assert all(row["rank"] == 99 - row["id"] for row in rows)
    links = [(k, k + 1) for k in range(20, 40)] + [(5, 30), (7, 6), (7, 7)]
    groups = {r["id"]: r["group"] for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert groups == {5: 5, 6: 6, 7: 6} | {k: 5 for k in range(20, 41)}
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_equal_all_pairs(documents):
    found = {row.doc_id: row for row in minhash.near_duplicates(documents, 80).collect()}
    assert {k: row.component_id for k, row in found.items()} == {
        k: {11: 10, 12: 10, 18: 17}.get(k, k) for k in range(10, 23)}
    assert [found[k].n_shingles for k in (14, 15, 16, 17)] == [0, 0, 0, 1]
    assert minhash.near_duplicates(documents.limit(0)).count() == 0


def test_forest_connects_what_all_links_connect():
    chance = np.random.default_rng(0)
    base = np.arange(200, dtype=np.uint64)
    sets = [np.unique(np.where(chance.random(200) < 0.06, chance.integers(1000, 9999, 200), base).astype(np.uint64))
            for _ in range(40)]
    links = {(a, b) for a in range(40) for b in range(a)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))}
    forest = list(minhash.forest(sets, np.arange(40), 85))
    assert {(max(pair), min(pair)) for pair in forest} <= links

    def components(pairs):
        group = list(range(40))
        for _ in range(40):
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
        return group
    assert components(forest) == components(links)


def test_sketches_estimate_similarity():
    sets = [np.arange(1, 301, dtype=np.uint64), np.arange(31, 331, dtype=np.uint64), np.array([5], np.uint64)]
    sketch = minhash.sketches([words.mixed(s) for s in sets], 512)
    assert (sketch != minhash.UNFILLED).all()
    assert abs((sketch[0] == sketch[1]).mean() - 270 / 330) < 0.08


def test_benchmark_items_are_found_with_edits(spark, documents):
    benchmark = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, "two  words"), (None, None), (None, ITEM), (4, " "), (3, prose(99, 30))],
                                      "item_id long, text string")
    found = decontamination.contaminated(documents, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(17, 2, 0), (18, 2, 0), (20, 1, 0), (22, 1, 1)]
    clean = decontamination.decontaminated(documents, benchmark)
    assert clean.columns == documents.columns and clean.count() == 11
    assert decontamination.contaminated(documents, benchmark.limit(0)).count() == 0


def fewest_edits(item: str, text: str) -> int:
    """Between the item and any stretch of the text, one character after the other."""
    row = [0] * (len(text) + 1)
    for k, letter in enumerate(item, start=1):
        above, row = row, [k]
        for j, other in enumerate(text):
            row.append(min(above[j] + (letter != other), above[j + 1] + 1, row[j] + 1))
    return min(row)


def test_items_of_every_length_equal_a_full_comparison():
    chance = random.Random(4)
    items = [(size, prose(size, 40, "abcdef")[:size]) for size in range(1, 90)]
    texts = []
    for _, item in items:
        for edits in range(7):
            changed = list(item)
            for _ in range(edits):
                at = chance.randrange(len(changed) + 1)
                changed[at:at + chance.randrange(2)] = chance.choices("xyz", k=chance.randrange(2))
            texts.append(" ".join([prose(chance.random(), 4, "ghi"), "".join(changed), prose(chance.random(), 4, "ghi")]))
    texts = [" ".join(text.split()) for text in texts]
    found = decontamination.find_items(decontamination.benchmark_indexes(items, 0.08), pa.array(texts))
    for k, text in enumerate(texts):
        size, item = items[k // 7]
        edits = fewest_edits(" ".join(item.split()), text)
        got = {f["item_id"]: f["edits"] for f in found[k]}
        assert got.get(size) == (edits if edits <= int(len(" ".join(item.split())) * 0.08) else None), (item, text)


def test_mix_reaches_its_targets(spark):
    rows = [(k, prose(k, 20), "a" if k < 600 else "b" if k < 660 else None) for k in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, plan = mixing.plan_mix(table)
    targets = {row.source: row for row in plan.collect()}
    # b may repeat three times only; a and the null source share the rest 5 to 1
    assert targets["b"].target == 3600
    assert math.isclose(targets["a"].target, 16400 * 5 / 6) and math.isclose(targets[None].target, 16400 / 6)
    taken = mixing.mixed_corpus(table)
    documents_taken = dict(taken.groupBy("source").count().collect())
    assert all(abs(20 * documents_taken[s] - targets[s].target) <= 20 for s in targets)
    assert mixing.mixed_corpus(table.limit(0)).count() == 0


def test_mix_keeps_clashing_columns(documents):
    mixed = mixing.mixed_corpus(documents)
    assert mixed.columns == [*documents.columns, "repetition"]
    assert {row.target for row in mixed.collect()} == {"t"}


def test_languages_of_held_out_texts(spark):
    vocabularies = {"one": prose(1, 150).split(), "two": prose(2, 150).split(), "three": prose(3, 150).split()}
    names = [list(vocabularies)[k % 3] for k in range(240)]
    rows = [(k, " ".join(random.Random(k).choices(vocabularies[name], k=60)), name) for k, name in enumerate(names)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(table.where("doc_id < 120"))
    odd = spark.createDataFrame([(900, None, "one"), (901, "12 + ½ ²", "one"), (902, "", None)], table.schema)
    answers = table.where("doc_id >= 120").union(odd).select("doc_id", "lang", language.language_of(model, F.col("text")).alias("p")).collect()
    known = [row for row in answers if row.doc_id < 900]
    assert sum(row.p.lang == row.lang for row in known) >= 0.95 * len(known)
    assert all(row.p.lang == "und" and row.p.score == 0 and not row.p.reliable for row in answers if row.doc_id >= 900)
    nothing = language.learn_languages(table.limit(0))
    assert table.limit(1).select(language.language_of(nothing, F.col("text")).alias("p")).first().p.lang == "und"


def test_every_language_gives_a_text_before_any_gives_two(spark):
    rows = [(f"{prose(k, 5)} {copy}", f"lang{k}") for k in range(30) for copy in range(6)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), max_bytes=30 * 256)
    assert len(model.samples) == 30


def test_toxicity_of_held_out_texts(spark):
    rows = [(k, prose(k, 60) + (" awful insult, " if k % 4 == 0 else " ") + prose(-k, 10)) for k in range(600)]
    table = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0) if k % 50 else None) for k in range(400)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(table, labels)
    scores = {r.doc_id: r.s for r in table.select("doc_id", toxicity.toxicity_of(model, F.col("text")).alias("s")).collect()}
    right = [(scores[k] >= 0.7) == (k % 4 == 0) for k in range(400, 600)]
    assert sum(right) >= 190 and 0 <= scores[900] == scores[901] < 0.7
    untrained = toxicity.learn_toxicity(table, labels.limit(0))
    assert table.limit(1).select(toxicity.toxicity_of(untrained, F.col("text")).alias("s")).first().s == 0.5


def test_toxicity_learns_from_whole_texts(spark, monkeypatch):
    """Long texts keep all their features; a smaller limit takes fewer texts."""
    learnt = []
    monkeypatch.setattr(toxicity, "_train", lambda places, toxic, epochs: learnt.append([len(p) for p in places]))
    texts = [prose(k, 3000) for k in range(6)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(6)], "doc_id long, toxic int")
    whole = [len(np.unique(toxicity.features(pa.array([text]))[0])) for text in texts]
    toxicity.learn_toxicity(table, labels)
    toxicity.learn_toxicity(table, labels, max_features=30_000)
    assert learnt[0] == whole
    assert len(learnt[1]) == 3 and set(learnt[1]) <= set(whole)


def test_importance_prefers_the_target(spark):
    rows = [(k, prose(k, 80, "aeioubcdfg" if k % 2 else "wxzkq!%#")) for k in range(200)]
    table = spark.createDataFrame(rows + [(900, None)], "doc_id long, text string")
    ratios = importance.learn_importance(table, table.where("doc_id % 2 = 1 AND doc_id < 100").select("doc_id"))
    drawn = importance.resampled(table, ratios, count=100).collect()
    assert all(row.selected == (row.doc_id % 2 == 1) for row in drawn if row.doc_id < 900)
    assert sum(row.selected for row in importance.resampled(table, ratios, count=7).collect()) == 7
    assert importance.resampled(table.limit(0), ratios, count=5).count() == 0


def test_number_of_targets_follows_the_labels(spark):
    table = spark.createDataFrame([(k, "text") for k in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(400)] + [(5, None), (1, 0), (9000, 0)], "doc_id long, quality int")
    assert importance.expected_targets(table, labels) == math.ceil(1000 * (0.75 + 3 * math.sqrt(0.75 * 0.25 / 400)))
    assert importance.expected_targets(table, labels.where("quality = 0")) == 1000
    assert importance.expected_targets(table.limit(0), labels) == 0


def test_text_probabilities(spark, documents):
    texts = documents.select("doc_id", "text", (F.col("doc_id") % 4 == 3).alias("held_out"))
    rows = {row.doc_id: row for row in ngram_model.score_texts(texts).collect()}
    tokens = {row.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (row.text or "").lower()) + [None] for row in texts.collect()}
    trained = [word for k, found in tokens.items() if k % 4 != 3 for word in found]
    for k, found in tokens.items():
        base = sum(math.log10((trained.count(w) + 1) / (len(trained) + len(set(trained)) + 1)) for w in found[:200])
        assert (rows[k].n_tokens, rows[k].train_tokens) == (len(found), len(trained))
        assert rows[k].n_known == sum(w in set(trained) for w in found)
        assert len(found) > 200 or math.isclose(rows[k].base_score, base)
        assert rows[k].score < 0
    assert rows[11].score > rows[11].base_score  # held out, with a copy among the training texts
    assert ngram_model.score_texts(texts.limit(0)).count() == 0


def test_next_word_chances_add_up_to_at_most_one(spark):
    """Score every one-word text: with the empty text their chances can't exceed 1."""
    words_of = [f"w{k}" for k in range(30)]
    rows = [(k, " ".join(random.Random(k).choices(words_of, k=6)), False) for k in range(60)]
    rows += [(1000 + k, word, True) for k, word in enumerate(words_of)] + [(2000, "", True)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    total = sum(10 ** row.score for row in ngram_model.score_texts(table).where("doc_id >= 1000").collect())
    assert 0 < total <= 1.02


def test_text_probabilities_do_not_depend_on_the_split(spark, monkeypatch):
    """Many small shards, where frequent words are split, give the scores of a single one."""
    rows = [(k, " ".join(f"often {random.Random(100 * k + n).choice('abc')}" for n in range(25)), k % 5 == 0) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)
    whole = {row.doc_id: row.score for row in ngram_model.score_texts(table).collect()}
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", 1000)
    for row in ngram_model.score_texts(table).collect():
        assert math.isclose(row.score, whole[row.doc_id], rel_tol=1e-5)


def test_rare_words_keep_their_counts(spark, monkeypatch):
    """A word seen once in each of many slices of one text is likelier than an unseen one."""
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", 1000)
    rows = [(k, f"{prose(k, 30)}{' scattered' if k % 2 else ''}", False) for k in range(20)]
    rows += [(100, "unheard scattered unheard", True), (101, "unheard novel unheard", True)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        scored = ngram_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"))
        scattered, novel = scored.where("doc_id >= 100").orderBy("doc_id").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert math.isclose(scattered.base_score - novel.base_score, math.log10(11))
    assert scattered.score > novel.score + 0.3


def test_text_probabilities_equal_direct_counts(spark, monkeypatch):
    """The word two back decides what follows, as in counts of all rows of three, two and one words."""
    monkeypatch.setattr(ngram_model, "SHARD_BYTES", 300)
    texts = [["red", "x", "one"], ["blue", "x", "two"]] * 20 + [["red", "x", "one"], ["red", "x", "two"], ["new", "x"], []]
    rows = [(k, " ".join(text), k >= 40) for k, text in enumerate(texts)]
    scores = {row.doc_id: row.score for row in ngram_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()}
    seen = Counter()
    for text in texts[:40]:
        padded = ["<", "<", *text, ">"]
        for k in range(2, len(padded)):
            seen.update([padded[k], ("after", padded[k - 1]), (padded[k - 1], padded[k]), ("after", *padded[k - 2:k]),
                         tuple(padded[k - 2:k + 1])])
    words_seen = {word: count for word, count in seen.items() if isinstance(word, str)}
    for k, text in enumerate(texts):
        padded, total = ["<", "<", *text, ">"], 0.0
        for a, b, c in zip(padded, padded[1:], padded[2:]):
            chance = (seen[c] + 1) / (sum(words_seen.values()) + len(words_seen) + 1)
            extra = max(seen["after", b], 1) ** 0.75
            chance = (seen[b, c] + extra * chance) / (seen["after", b] + extra)
            weight = ngram_model.CONTEXT_WEIGHT
            total += math.log10((seen[a, b, c] + weight * chance) / (seen["after", a, b] + weight))
        assert math.isclose(scores[k], total, rel_tol=1e-5)
    assert scores[40] > scores[41] + 0.3
