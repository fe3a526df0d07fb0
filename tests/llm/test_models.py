import random

import numpy as np
from pyspark.sql import functions as F

from panelfit.llm.language import identify_language
from panelfit.llm.neighbours import first_copies, nearest
from panelfit.llm.quality import isotonic, score_quality
from tests.llm.rows import ODD, table, twice, words


def test_quality_is_learned_from_text_alone(spark):
    chance = random.Random(4)
    good = [" ".join(words(chance, 60)).capitalize() + "." for _ in range(400)]
    bad = [" ".join(w.upper() + "!!" for w in words(chance, 60)) for _ in range(200)]
    texts = good + bad + ODD
    labels = spark.createDataFrame([(i, int(i < len(good)) if i % 50 else None) for i in range(len(good + bad))], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_quality(table(spark, texts), labels).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    held = [r for i, r in found.items() if r.held_out and i < len(good + bad)]
    assert len(held) > 50 and np.mean([r.predicted == (r.doc_id < len(good)) for r in held]) > 0.97
    none = score_quality(table(spark, ODD), labels.limit(0)).collect()
    assert {r.score for r in none} == {0.5} and len(none) == len(ODD)


def test_calibration_never_falls():
    curve = isotonic(np.array([0, 5, 1, 0, 9.0]), np.array([4, 5, 5, 0, 9.0]))
    assert (np.diff(curve) >= 0).all() and 0 < curve[0] < curve[-1] < 1


def test_languages_by_their_letters(spark):
    chance = random.Random(6)
    letters = {"aa": "abdegilmnorstu", "bb": "kwyzfhjoeip", "cc": "éèàçmnrstuo"}
    rows = [(name, " ".join(words(chance, 40, letters[name]))) for _ in range(60) for name in letters]
    learning = spark.createDataFrame([(i, t, n) for i, (n, t) in enumerate(rows[:120])] + [(900, None, "aa"), (901, "text", None)],
                                     "doc_id long, text string, lang string")
    texts = [t for _, t in rows[120:]] + ODD + ["½ ² 3"]
    found = {r.doc_id: r for r in identify_language(table(spark, texts), learning).collect()}
    assert [found[i].lang_pred for i in range(60)] == [n for n, _ in rows[120:]]
    letterless = [i for i, t in enumerate(texts) if not any(c.isalpha() for c in t or "")]
    assert {i for i, r in found.items() if r.lang_pred == "und"} == set(letterless) and all(found[i].score == 0 for i in letterless)
    assert {r.lang_pred for r in identify_language(table(spark, ODD), learning.limit(0)).collect()} == {"und"}


def test_nearest_match_all_inner_products(spark):
    chance = np.random.default_rng(1)
    vectors = [v.tolist() for v in chance.normal(size=(40, 16))[chance.integers(0, 40, 900)] + 0.3 * chance.normal(size=(900, 16))]
    vectors[100:160] = [vectors[0]] * 60
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    rows = spark.createDataFrame([(i, v, 0.0, 0) for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, score double, rank int")
    found = {}
    for r in nearest(rows, "vec_id % 20 = 0", 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = np.array(vectors)
    recalls = []
    for query in range(0, 900, 20):
        scores = exact @ exact[query]
        want = [i for i in np.lexsort((np.arange(900), -scores.round(9))) if i != query][:20]
        assert len(found[query]) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in found[query])
        recalls.append(len({i for i, _ in found[query]} & set(want)) / 20)
    assert np.mean(recalls) >= 0.9 and set(found) == set(range(0, 900, 20))
    assert nearest(rows.limit(0), "vec_id % 20 = 0").count() == 0
    again = nearest(twice(rows), "vec_id % 20 = 0").collect()
    assert len(again) == 20 * len(found) and {(r.query_id, r.vec_id) for r in again} == {(q, i) for q, near in found.items() for i, _ in near}


def test_copies_of_a_common_vector_are_spread_over_tasks(spark):
    rows = spark.range(3000).selectExpr("id as _id", "cast('v' as binary) as _vector", "7L as _key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = first_copies(rows.union(rows), 5).select("_id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.task for r in found}) > 4 and len({r._id for r in found}) == len(found) < 6 * 64
    assert {0, 1, 2, 3, 4} <= {r._id for r in found}
    common = spark.range(600).selectExpr("id as vec_id", "if(id % 3 = 0, array(1D, 2D), array(1D, -id)) as embedding")
    nearest_ids = {}
    for r in nearest(common, "vec_id % 3 = 0", 5).orderBy("query_id", "rank").collect():
        nearest_ids.setdefault(r.query_id, []).append(r.vec_id)
    assert nearest_ids == {q: [i for i in range(0, 18, 3) if i != q][:5] for q in range(0, 600, 3)}
