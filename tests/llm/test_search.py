"""Searches for test items and for hard negatives, each against a plain version that compares everything."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelfit.llm import words as words_module
from panelfit.llm.lexical import Shard, rank_documents
from panelfit.llm.negatives import mine_negatives
from panelfit.llm.passages import find_passages, without_passages
from tests.llm.rows import ODD, table, twice, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def items_table(spark, texts):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "item_id long, text string, matches string, n_words int")


@pytest.fixture
def small_slices(monkeypatch):
    """Items in slices of a few, so that several passes are made."""
    monkeypatch.setattr(words_module.slices, "__defaults__", (300,))


def passages_found(docs, items):
    return {r.doc_id: (r.n_words, r.n_hit, tuple(r["items"])) for r in find_passages(docs, items).collect()}


def passages_expected(texts, items, size=10):
    windows = {}
    for i, item in enumerate(items):
        of = plain_words(item)
        width = min(size, len(of))
        for at in range(len(of) - width + 1 if of else 0):
            windows.setdefault(tuple(of[at : at + width]), set()).add(str(i))
    out = {}
    for doc, text in enumerate(texts):
        of, hit, found = plain_words(text), set(), set()
        for width in {len(w) for w in windows}:
            for at in range(len(of) - width + 1):
                if owners := windows.get(tuple(of[at : at + width])):
                    hit |= set(range(at, at + width))
                    found |= owners
        out[doc] = (len(of), len(hit), tuple(sorted(found)))
    return out


def passage_rows():
    chance = random.Random(3)
    items = [" ".join(words(chance, n)) for n in (30, 12, 10, 9, 3, 25)] + [None, "", "...", "word word", "漢字 É x"]
    items.append(items[0].upper())
    texts = []
    for i in range(60):
        parts = words(chance, 40)
        source = (items[i % 6] or "").split()
        parts[10:10] = source[i % 7 : i % 7 + 8 + i % 9]
        texts.append(", ".join(parts) if i % 2 else " ".join(parts).title())
    return texts + [items[0] + "\n" + items[0], items[4], "é x 漢字 é x"] + ODD, items


def test_passages_are_those_of_a_search_word_by_word(spark):
    texts, items = passage_rows()
    want = passages_expected(texts, items)
    docs = table(spark, texts)
    assert passages_found(docs, items_table(spark, items)) == want
    assert sum(v[1] > 0 for v in want.values()) > 20
    assert passages_found(twice(docs), twice(items_table(spark, items)).where("item_id is not null")) == want
    clean = without_passages(docs, items_table(spark, items))
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, v in want.items() if not v[1]}


def test_passages_over_several_slices_and_without_rows(spark, small_slices):
    texts, items = passage_rows()
    assert passages_found(table(spark, texts), items_table(spark, items)) == passages_expected(texts, items)
    assert passages_found(table(spark, texts).limit(0), items_table(spark, items)) == {}
    assert passages_found(table(spark, texts), items_table(spark, items).limit(0)) == passages_expected(texts, [])


def test_longest_match_comes_first_with_its_place(spark):
    chance = random.Random(8)
    item, other = words(chance, 40), words(chance, 30)
    text = " ".join(other[:5] + item[3:25] + other[5:9] + item[20:31])
    found = find_passages(table(spark, [text]), items_table(spark, [" ".join(item)])).first()
    assert [(m.start, m.length, m.item_id) for m in found.matches] == [(5, 22, "0"), (31, 11, "0")] and found.n_hit == 33


def ranking(texts, items, most=10):
    terms = {i: Counter(plain_words(t)) for i, t in enumerate(texts) if plain_words(t)}
    n, length = len(terms), sum(sum(t.values()) for t in terms.values())
    holding = Counter(w for t in terms.values() for w in t)
    out = []
    for item, query in enumerate(items):
        scores = []
        for doc, own in terms.items():
            damping = 10 + 90 * sum(own.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * damping))
                        for w in set(plain_words(query)) if w in own)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)]
    return out


def test_ranking_is_that_of_scoring_every_document(spark, small_slices):
    chance = random.Random(5)
    known = words(chance, 120)
    texts = [" ".join(chance.choices(known, range(1, 121), k=chance.randint(1, 80))) for _ in range(300)]
    texts += [texts[7]] * 40 + ODD
    items = [" ".join(chance.choices(known, k=k)) for k in (1, 2, 5, 12, 30)] + [texts[7], None, "", "unheard", "É ß word a a a"]
    want = ranking(texts, items)
    docs = table(spark, texts)

    def found(docs, items):
        return sorted(tuple(r) for r in rank_documents(docs, items).select("item_id", "rank", "doc_id", "score").collect())

    assert found(docs, items_table(spark, items)) == want and len(want) > 50
    assert found(docs.limit(0), items_table(spark, items)) == [] == found(docs, items_table(spark, items).limit(0))
    doubled = found(twice(docs), items_table(spark, items))
    assert [r[1] for r in doubled if r[0] == 0] == list(range(1, 11)) and doubled[0][2] == doubled[1][2]


def test_no_accumulator_is_made_for_a_document_that_comes_too_late():
    # Term 1 is rare and heavy; term 2 is in every document and adds little.
    docs = [np.array([1, 2, 0])] * 3 + [np.array([2, 0])] * 50
    bounds = np.cumsum([0, *map(len, docs)])
    shard = Shard(np.arange(53), np.concatenate(docs), bounds, np.array([0, 9000, 1]), 53, 56)
    ids, scores = shard.best([1, 2], 3, 0)
    assert ids.tolist() == [0, 1, 2] and shard.made.sum() == 3 and len(set(scores.tolist())) == 1
    assert scores[0] == shard.adds[shard.docs == 0].sum()


def mined(rows, condition="vec_id % 10 = 0"):
    return sorted(tuple(r) for r in mine_negatives(rows, condition).collect())


def test_negatives_are_those_of_scoring_every_pair(spark):
    chance = np.random.default_rng(2)
    vectors = (chance.normal(size=(30, 20))[chance.integers(0, 30, 500)] + 0.6 * chance.normal(size=(500, 20))).tolist()
    vectors[200:260] = [vectors[0]] * 60
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [1.0] * 19, [], [0.0] * 20, [1.5, -2.0]]
    labels = [int(x) for x in chance.integers(0, 4, 500)] + [1] * len(odd)
    labels[3] = labels[40] = None
    rows = spark.createDataFrame([(i, v, l, 0, 0.5) for i, (v, l) in enumerate(zip(vectors + odd, labels))],
                                 "vec_id long, embedding array<double>, label int, rank int, _id double")
    used = {i: np.floor(256 * np.array(v + [0.0] * (20 - len(v)))).astype(int)
            for i, v in enumerate(vectors + odd) if labels[i] is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for anchor in (i for i in used if i % 10 == 0):
        scores = sorted((-int(used[i] @ used[anchor]), i) for i in used if i != anchor)
        for reach, positive in [s for s in scores if labels[s[1]] == labels[anchor]][:5]:
            fits = [(s, i) for s, i in scores if labels[i] != labels[anchor] and 30 * -reach <= 100 * -s <= 90 * -reach][:10]
            want += [(anchor, positive, rank, i, -reach, -s) for rank, (s, i) in enumerate(fits, 1)]
    assert mined(rows) == sorted(want) and len(want) > 500
    assert mined(twice(rows)) == sorted(want)
    assert mined(rows.limit(0)) == [] == mined(rows, "vec_id < 0")
    with pytest.raises(ValueError, match="64-bit"):
        mined(spark.createDataFrame([(0, [1e12], 0)], "vec_id long, embedding array<double>, label int"))
