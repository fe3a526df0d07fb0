import hashlib
import random
import re

from panelfit.llm.components import connected_components
from panelfit.llm.exact_dedup import BASES, PRIME, _chunk_weights, combine, find_exact_copies, fingerprints
from panelfit.llm.near_dedup import find_near_copies, link_block
from panelfit.llm.shingles import shingle_sets
from tests.llm.rows import ODD, table, twice, words

import numpy as np
import pyarrow as pa


def some_texts():
    chance = random.Random(3)
    texts = list(ODD)
    for _ in range(12):
        base = words(chance, chance.randint(4, 120))
        texts.append(" ".join(base))
        for _ in range(chance.randint(0, 6)):
            copy = list(base)
            for _ in range(chance.randint(0, 3)):
                copy[chance.randrange(len(copy))] = "changed" + str(chance.randrange(99))
            texts.append(chance.choice([" ", "  ", "\n"]).join(copy))
    return texts


def test_fingerprints_compose_and_equal_the_polynomial():
    chance = random.Random(1)
    texts = [chance.randbytes(n) for n in (0, 1, 4095, 4096, 4097, 20_000)]
    for text, found in zip(texts, fingerprints(texts, _chunk_weights())):
        want = [0, 0]
        for byte in text:
            want = [(h * base + byte) % PRIME for h, base in zip(want, BASES)]
        assert found == want[0] << 31 | want[1]
    left, right = texts[3], texts[4]
    halves = [(h >> 31, h & PRIME) for h in fingerprints([left, right, left + right], _chunk_weights())]
    assert combine(halves[0], halves[1], len(right)) == halves[2]


def test_exact_copies_match_grouping_by_normalised_text(spark):
    texts = some_texts()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    found = {r.doc_id: r for r in find_exact_copies(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(plain):
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (plain.index(text), plain.count(text), plain.index(text) == i)
        assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_large_group_of_copies_is_compared_in_slices(spark):
    found = find_exact_copies(table(spark, ["same text"] * 700 + ["other"])).collect()
    assert {(r.keep_id, r.group_size) for r in found} == {(0, 700), (700, 1)}


def test_repeated_rows_stay_or_go_together(spark):
    texts = some_texts()[:40] + ["same text"] * 3
    exact = {r.doc_id: (r.keep_id, 2 * r.group_size, r.kept) for r in find_exact_copies(table(spark, texts)).collect()}
    found = find_exact_copies(twice(table(spark, texts))).where("doc_id is not null").collect()
    assert len(found) == 2 * len(texts) and all(exact[r.doc_id] == (r.keep_id, r.group_size, r.kept) for r in found)
    near = {tuple(r) for r in find_near_copies(table(spark, texts)).collect()}
    found = find_near_copies(twice(table(spark, texts))).where("doc_id is not null").collect()
    assert len(found) == 2 * len(texts) and set(map(tuple, found)) == near


def word_sets(texts):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[k:k + 5]) for k in range(len(own) - 4)} if len(own) >= 5 else {tuple(own)} if own else set())
    return sets


def components(sets):
    least = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and least[i] != least[j]:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return least


def test_near_copies_match_comparison_of_all_pairs(spark):
    texts = some_texts()
    sets = word_sets(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in find_near_copies(table(spark, texts)).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, components(sets)))}


def test_long_words_of_two_letters_stay_apart(spark):
    # Made up for the test: each letter's place follows from the binary digits of its number (the Thue-Morse sequence).
    texts = ["".join(pair[n.bit_count() % 2] for n in range(size)) for size in (1024, 4096, 32768) for pair in ("ab", "ba")]
    texts += [" ".join(["one two three four", *texts[:2], "one two three four"])] + [t.upper() for t in texts]
    sets = word_sets(texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in find_near_copies(table(spark, texts)).collect()}
    assert found == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, components(sets)))}


def test_a_block_is_linked_like_all_pairs():
    texts = some_texts()
    hashed = list(shingle_sets(pa.array(texts)))
    sets = word_sets(texts)
    assert [len(h) for h in hashed] == [len(s) for s in sets]
    some = [i for i, h in enumerate(hashed) if len(h)]
    root = list(range(len(some)))
    for a, b in link_block([hashed[i] for i in some], 80):
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = [new if r == old else r for r in root]
    assert root == components([sets[i] for i in some])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (301, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {300: 300, 301: 300}


def test_empty_tables(spark):
    assert find_exact_copies(table(spark, ["x"]).limit(0)).count() == 0
    assert find_near_copies(table(spark, ["x"]).limit(0)).count() == 0
    assert np.array_equal(list(shingle_sets(pa.array([], pa.string()))), [])
