import os
import random
import time
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelfit.llm.byte_bpe import default_ranks, load_encoding
from panelfit.llm.packing import pack_tokens
from panelfit.llm.piece_lattice import PieceLattice, piece_counts, segment_texts
from tests.llm.rows import ODD, table, words

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_packed_pieces_give_all_ids_back(spark):
    chance = random.Random(2)
    gaps = [" " * 1_200_000, "a" + "\n" * 1_100_000 + " b", "x" + " " * 1_050_000]
    texts = ODD + gaps + [" ".join(words(chance, chance.randint(1, 900))) for _ in range(60)] + ["a \n b", "x <|endoftext|> y"]
    pieces = pack_tokens(table(spark, texts), default_ranks(), open_windows=4).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        docs[p.doc_id].append((p.start, array("I", p.ids).tolist(), p.doc_tokens))
        windows[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        if text in gaps:
            ids = [x for _, part, _ in sorted(docs[i]) for x in part]
            assert load_encoding(default_ranks()).decode(ids[:-1]) == text and docs[i][0][2] == len(ids)
            continue
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for _, part, _ in sorted(docs[i]) for x in part] == ids and {t for *_, t in docs[i]} == {len(ids)}
        assert [s for s, *_ in sorted(docs[i])] == [sum(len(p) for _, p, _ in sorted(docs[i])[:k]) for k in range(len(docs[i]))]
    for parts in windows.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    filled = sorted(sum(n for _, n in parts) for parts in windows.values())
    assert filled[-1] <= 1024 and filled[1:] == [1024] * (len(filled) - 1)
    assert pack_tokens(table(spark, texts).limit(0), default_ranks()).count() == 0


def all_ways(lattice, word):
    """Every segmentation of a short word with its score."""
    if not word:
        return [(0.0, ())]
    ways = [(s + lattice.pieces[word[:n]][1], (lattice.pieces[word[:n]][0], *ids))
            for n in range(1, len(word) + 1) if word[:n] in lattice.pieces for s, ids in all_ways(lattice, word[n:])]
    if word[0] not in lattice.pieces:
        spelled = [lattice.bytes[b] for b in word[0].encode()]
        ways += [(s + sum(lattice.scores[i] for i in spelled), (*spelled, *ids)) for s, ids in all_ways(lattice, word[1:])]
    return ways


PROSE = """The committee published its annual report on water quality in March. Several members asked whether the
measurements from the northern stations could be compared with those of earlier years, because the instruments had been
replaced. The chairman explained that both sets of instruments were used side by side for six months, and that the
differences were smaller than the usual variation between two samples."""


@pytest.fixture(scope="module")
def counts(spark):
    return piece_counts(table(spark, [PROSE] * 20 + ODD), PIECES)


def test_piece_counts_are_those_of_the_model(spark, counts):
    model = SentencePieceProcessor(model_file=PIECES)
    plain = Counter(i for text in [PROSE] * 20 + ODD for i in model.encode(text or ""))
    assert {i: n for i, n in enumerate(counts) if n} == plain
    assert not piece_counts(table(spark, ODD).limit(0), PIECES).any()


def test_best_segmentations_match_all_segmentations(counts):
    lattice, chance = PieceLattice(PIECES, counts, best=4), random.Random(1)
    for text in ["", "a", "the cat", "①é\nx", *("".join(chance.choices("thea ①n\n", k=9)) for _ in range(40))]:
        ways = {array("i", ids).tobytes(): score for score, ids in all_ways(lattice, lattice.normalise(text))}
        found = lattice.encode(text)
        assert [s for s, _ in found] == sorted(ways.values(), reverse=True)[:4]
        assert len({ids for _, ids in found}) == len(found) and all(ways[ids] == s for s, ids in found)


def test_best_segmentation_is_mostly_the_models_own(counts):
    lattice, model = PieceLattice(PIECES, counts), SentencePieceProcessor(model_file=PIECES)
    names = sorted(set(PROSE.split()))
    same = [array("i", lattice.encode(name)[0][1]).tolist() == model.encode(name) for name in names]
    assert sum(same) >= 0.95 * len(names)
    # Shares of the counted pieces are probabilities.
    assert abs(sum(np.exp(list(lattice.scores.values()))) - 1) < 1e-3


@pytest.mark.parametrize("word", ["a" * 100_000, "ab" * 50_000, "".join(random.Random(3).choices("acgt", k=100_000))])
def test_very_long_words_take_seconds(counts, word):
    lattice, start = PieceLattice(PIECES, counts), time.process_time()
    found = lattice.encode(word)
    assert len(found) == 3 and all(lattice.decode(ids) == word for _, ids in found) and not lattice.known
    assert time.process_time() - start < 20


def test_segmentations_decode_to_their_text(spark, counts):
    found = segment_texts(table(spark, ODD), PIECES, counts, best=2).collect()
    assert all(r.restored for r in found) and {r.doc_id for r in found} == set(range(len(ODD)))
    assert [r.ids for r in found if r.doc_id == 0] == [b""]
