"""Phrases against plain counts, and the counting filter, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from fleetspark.llm import phrase_filter, phrases
from fleetspark.llm.words import mixed

SCHEMA = "doc_id long, text string, lang string"


def plain_collocations(rows, min_count, percent, best):
    """The same result by counting every phrase in one dictionary."""
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for k in range(len(words) - size + 1):
                    counts[lang, tuple(words[k:k + size])] += 1
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count}
    absorbed = set()
    for (lang, words), f in candidates.items():
        for size in range(2, len(words)):
            for k in range(len(words) - size + 1):
                if 100 * f >= percent * candidates[lang, words[k:k + size]]:
                    absorbed.add((lang, words[k:k + size]))
    rows = []
    for (lang, words), a in candidates.items():
        if (lang, words) not in absorbed:
            cuts = [(1000 * a * totals[lang] // (counts[lang, words[:k]] * counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            rows.append((lang, " ".join(words), a, counts[lang, words[:k]], counts[lang, words[k:]], totals[lang], score))
    rows.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    found = []
    for row in rows:
        ranks[row[0]] += 1
        if ranks[row[0]] <= best:
            found.append((row[0], ranks[row[0]], *row[1:]))
    return found


@pytest.fixture(scope="module")
def texts():
    chance = np.random.default_rng(5)
    words = ["New", "york", "CITY", "of", "the", "é", "Émile", "zoo", "\x1f", "x y", "is"]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n", "!?"]
    share = 1 / np.arange(1, len(words) + 1)
    rows = []
    for k in range(400):
        size = int(chance.integers(0, 30))
        text = "".join(w + e for w, e in zip(chance.choice(words, size, p=share / share.sum()), chance.choice(ends, size)))
        rows.append((k, text + " the New York city of" * int(chance.integers(0, 2)), [None, "en", "und", ""][k % 4]))
    return rows + [(900, None, "en"), (901, "", None), (901, "", None), (902, "of the of the " * 2000, "fr"), (903, " ,. ", "de")]


@pytest.mark.parametrize("percent", [100, 60])
def test_collocations_equal_plain_counts(spark, texts, percent):
    table = spark.createDataFrame(texts, SCHEMA)
    found = phrases.collocations(table, min_count=20, absorbed_percent=percent, best=40).drop("first_words").collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(texts, 20, percent, 40))


def test_many_parts_and_several_rounds_of_numbers_give_the_same(spark, texts, monkeypatch):
    table = spark.createDataFrame(texts, SCHEMA)
    for name, value in {"SENT_KEYS": 7, "FILTER_KEYS": 500, "PART_KEYS": 300}.items():
        monkeypatch.setattr(phrases, name, value)
    found = phrases.collocations(table, min_count=20, best=None).drop("first_words").collect()
    assert sorted(map(tuple, found)) == sorted(plain_collocations(texts, 20, 100, 10**9))


def test_tables_without_phrases(spark, texts):
    table = spark.createDataFrame(texts, SCHEMA).withColumn("n", table_column()).withColumn("found", table_column())
    assert phrases.collocations(table.limit(0)).count() == 0
    assert phrases.collocations(table, min_count=10**6).count() == 0
    assert phrases.collocations(table, min_count=20, max_words=1).count() == 0


def table_column():
    from pyspark.sql import functions as F

    return F.lit("a clashing name")


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    n = 9 * 10**12
    level = spark.createDataFrame([("en", "a b", n - 1, [n], [n - 2], 1, 0, 0)],
                                  "lang string, phrase string, n long, heads array<long>, tails array<long>, id long, first long, second long")
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: (spark.createDataFrame([("en", n)], "lang string, words long"), [level, level]))
    assert phrases.collocations(level).first().score == 1000 * (n - 1) * n // (n * (n - 2))


@pytest.mark.parametrize("part_bits", [0, 3])
def test_filter_gives_back_all_keys_and_counts(part_bits):
    chance = np.random.default_rng(2)
    keys = np.concatenate([chance.integers(0, 2**63, 5000), np.repeat([5, 2**40], 300), [0, 7, 7]]).astype(np.uint64)
    permuted, counts = phrase_filter.counted(keys)
    assert (phrase_filter.restored(mixed(keys)) == keys).all()
    parts = permuted >> np.uint64(64 - part_bits) if part_bits else np.zeros(len(permuted), np.uint64)
    for part in np.unique(parts):
        inside = parts == part
        stored = phrase_filter.packed(permuted[inside], counts[inside], part_bits)
        again, numbers = phrase_filter.unpacked(int(part), part_bits, *stored.values())
        assert (again == permuted[inside]).all() and (numbers == counts[inside]).all()
        twice = phrase_filter.counted(np.append(again, again[:1]), np.append(numbers, 4))
        assert (twice[0] == again).all() and twice[1][0] == numbers[0] + 4
    crowded = np.arange(300, dtype=np.uint64) << np.uint64(46)
    stored = phrase_filter.packed(crowded, np.ones(300, np.int64), 0)
    assert (phrase_filter.unpacked(0, 0, *stored.values())[0] == crowded).all()
