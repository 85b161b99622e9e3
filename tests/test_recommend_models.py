"""Recommendation and model jobs: brute-force TextRank, similarity, recall laws and
model quality."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from kestrel.plans import recommend


def test_tokens_latin_runs_and_han_bigrams(spark):
    # made-up catalogue text
    items = spark.createDataFrame(
        [(1, "Ab1 天地人 x", "T", None), (2, None, None, "水"), (3, None, None, None)],
        "id bigint, desc string, title string, name string")
    got = {r.item_id: r.words for r in recommend.item_tokens(items).collect()}
    assert got == {1: ["ab1", "天地", "地人", "x", "t"], 2: ["水"], 3: []}


def test_texts_of_a_small_catalogue_file_are_dealt_out(spark):
    # made-up catalogue text
    items = spark.range(100).selectExpr("id", "'a b' desc", "'c' title", "'d' name").coalesce(1)
    tokens = recommend.item_tokens(items)
    assert tokens.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism > 1
    assert tokens.select("item_id").distinct().count() == 100


def _brute_textrank(words, window=5):
    nbrs = defaultdict(set)
    for p, w in enumerate(words):
        for q in range(p + 1, min(len(words), p + window)):
            if words[q] != w:
                nbrs[w].add(words[q])
                nbrs[words[q]].add(w)
    nodes = set(words)
    s = {w: 0.0 for w in nodes}
    for _ in range(200):
        new = {w: 0.15 + 0.85 * sum(s[n] / len(nbrs[n]) for n in nbrs[w]) for w in nodes}
        change = max(abs(new[w] - s[w]) for w in nodes)
        s = new
        if change <= 0.001:
            break
    return s


def test_textrank_matches_brute_force(spark, data_root):
    cat = recommend.Catalogue(spark, os.path.join(data_root, "sf0.001"))
    scores = recommend.textrank_scores(cat.tokens, cat.edges)
    tokens = {r.item_id: r.words for r in cat.tokens.collect()}
    got = defaultdict(dict)
    for r in scores.collect():
        got[r.item_id][r.word] = r.score
    checked = 0
    for item_id, words in list(tokens.items())[:25]:
        want = _brute_textrank(words)
        assert set(got[item_id]) == set(want)
        for w, v in want.items():
            assert abs(got[item_id][w] - v) < 1e-9
        checked += 1
    assert checked > 0


def test_item_vectors_are_dealt_out_and_filled(spark):
    keywords = spark.createDataFrame([(i, ["a", "b", "c"]) for i in range(200)], "item_id bigint, keywords array<string>")
    tfidf = spark.createDataFrame([(i, "a", float(i)) for i in range(200)], "item_id bigint, word string, tfidf double")
    means = spark.createDataFrame([("a", [1.0, 3.0]), ("b", [0.5, 0.0])], "word string, vector array<float>")
    vocab = spark.createDataFrame([(0, "x"), (1, "b"), (2, "a"), (3, "y"), (4, "c")], "idx int, word string")
    rows = recommend.keyword_item_vectors(keywords, tfidf, means, vocab).withColumn("task", F.spark_partition_id()).collect()
    assert {r.item_id: r.vector for r in rows} == {i: [0.0, 0.25, 2.0 * i, 0.0, 1.0] for i in range(200)}
    assert len({r.task for r in rows}) == spark.sparkContext.defaultParallelism


def test_similar_pairs_are_true_pairs(spark, data_root):
    cat = recommend.Catalogue(spark, os.path.join(data_root, "sf0.001"))
    vecs = recommend.keyword_item_vectors(
        cat.keywords, cat.tfidf, recommend.word_vector_table(recommend.train_word_vectors(cat.tokens)),
        cat.vocab).cache()
    pairs = recommend.similar_item_pairs(vecs).collect()
    v = {r.item_id: r.vector for r in vecs.collect()}
    for p in pairs:
        assert p.item_id != p.other_id
        d = math.dist(v[p.item_id], v[p.other_id])
        assert abs(d - p.distance) < 1e-6 and d < 1.0
    assert {(p.item_id, p.other_id) for p in pairs} == {(p.other_id, p.item_id) for p in pairs}


def test_recall_never_repeats_history(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    cat, profile = recommend.profile_inputs(spark, data_dir)
    profile = profile.cache()
    first, model, ratings = recommend.als_recommendations(profile, None)
    first = first.cache()
    assert first.groupBy("sn").count().agg(F.max("count")).first()[0] <= 10
    again, _, _ = recommend.als_recommendations(profile, first)
    assert again.join(first, ["sn", "item_id"]).count() == 0
    # training error below predicting the mean score
    pred = model.transform(ratings)
    mse = pred.agg(F.avg((F.col("score") - F.col("prediction")) ** 2)).first()[0]
    var = ratings.agg(F.var_pop("score")).first()[0]
    assert mse < var


def test_recall_takes_item_ids_beyond_the_integer_range(spark):
    # made-up profile scores with item ids above 2 ** 31
    profile = spark.createDataFrame([(f"u{u}", 50_000_000_000 + i, float((u * i) % 7)) for u in range(6) for i in range(5)],
                                    "sn string, item_id bigint, score double")
    found = recommend.als_recommendations(profile, None, k=3)[0].collect()
    assert len(found) == 18 and all(50_000_000_000 <= r.item_id < 50_000_000_005 for r in found)


def test_a_second_recall_skips_and_extends_the_history(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    seen = recommend.als_recall(spark, data_dir).select("sn", "item_id").limit(50).collect()
    history = str(tmp_path / "history")
    spark.createDataFrame(seen, "sn string, item_id bigint").write.parquet(history)
    second = {(r.sn, r.item_id) for r in recommend.als_recall(spark, data_dir, history).collect()}
    assert second and not second & {tuple(r) for r in seen}
    after = {(r.sn, r.item_id) for r in spark.read.parquet(history).collect()}
    assert after == second | {tuple(r) for r in seen}


def test_keyword_graphs_of_many_items_share_one_pass(spark):
    """Items cut across Arrow batches keep their own graphs, and no item costs a call of its own."""
    import pyarrow as pa
    import pyarrow.compute
    # made-up graphs: item i is a path of i + 2 words; the last one is longer than a part
    edges = [(i, f"w{j:06}", f"w{j + 1:06}") for i in range(40) for j in range(i + 1)]
    edges += [(i, f"w{j:06}", None) for i in range(40) for j in range(i + 2)]
    rows = pa.table(dict(zip(("item_id", "word_a", "word_b"), map(list, zip(*sorted(edges, key=lambda e: e[0]))))))
    together = pa.Table.from_batches([recommend._textrank_items(rows)]).to_pylist()
    limit, recommend.TEXTRANK_ROWS = recommend.TEXTRANK_ROWS, 50
    try:
        parts = pa.Table.from_batches(recommend._textrank_batches(rows.to_batches(max_chunksize=17))).to_pylist()
    finally:
        recommend.TEXTRANK_ROWS = limit
    alone = [r for i in range(40) for r in recommend._textrank_items(
        rows.filter(pa.compute.equal(rows["item_id"], i))).to_pylist()]
    want = {(r["item_id"], r["word"]): round(r["score"], 9) for r in alone}
    assert len(want) == sum(i + 2 for i in range(40))
    for found in (together, parts):
        assert {(r["item_id"], r["word"]): round(r["score"], 9) for r in found} == want


def test_every_action_has_features_without_an_item_vector(spark):
    # made-up actions; item 2 has no vector and no profile
    actions = spark.createDataFrame([("u1", 1, 30), ("u1", 2, 5)], "sn string, item_id bigint, duration bigint")
    items = spark.createDataFrame([(1, 100), (2, 100)], "id bigint, length bigint")
    vectors = spark.createDataFrame([(1, [0.5, 0.0])], "item_id bigint, vector array<double>")
    profile = spark.createDataFrame([("u1", 1, 3.0, ["a"], "p", "c")], "sn string, item_id bigint, score double, "
                                    "keywords array<string>, province string, city string")
    rows = recommend.ctr_feature_rows(actions, items, vectors, profile, recommend.feature_dictionary(profile)).collect()
    assert {r.item_id: (r.label, list(r.features.toArray())) for r in rows} == {
        1: (1.0, [0.5, 0.0, 1.0, 1.0, 3.0]), 2: (0.0, [0.0] * 5)}


def test_item_vectors_join_the_actions_sparsely(spark, capsys):
    # made-up actions and a vector with one filled slot of many
    rows = spark.createDataFrame([("u1", 1, 3.0, ["a"], "p", "c"), ("u1", 2, 1.0, ["a"], "p", "c")],
                                 "sn string, item_id bigint, score double, keywords array<string>, province string, city string")
    vectors = spark.createDataFrame([(1, [0.0] * 400 + [0.5] + [0.0] * 99)], "item_id bigint, vector array<double>")
    features = recommend.assemble_features(rows, vectors, recommend.feature_dictionary(rows))
    assert {r.item_id: [*zip(*(x.tolist() for x in (r.features.indices, r.features.values)))] for r in features.collect()} == {
        1: [(400, 0.5), (500, 1.0), (501, 1.0), (502, 3.0)], 2: [(500, 1.0), (501, 1.0), (502, 1.0)]}
    features.explain()
    joined = capsys.readouterr().out.split("Join [item_id")[0]
    assert "_sparse#" in joined and "vector#" not in joined  # no dense array leaves the join


def test_user_profile_scores(spark):
    # made-up actions: a view two days before the as-of time, one of a day, a complete one
    actions = spark.createDataFrame(
        [("u1", 1, 30, "2026-05-04 00:00:00", "app"), ("u1", 2, 30, "2026-05-05 00:00:00", "app"),
         ("u1", 3, 100, "2026-05-04 00:00:00", "app"), ("u1", 1, 10, "bad time", "app")],
        "sn string, item_id bigint, duration bigint, time string, channel string")
    items = spark.createDataFrame([(1, 100), (2, 100), (3, 100)], "id bigint, length bigint")
    keywords = spark.createDataFrame([(1, ["a"]), (2, ["b"]), (3, ["c"])],
                                     "item_id bigint, keywords array<string>")
    users = spark.createDataFrame([("u1", "p", "c")], "sn string, province string, city string")
    got = {r.item_id: r for r in recommend.viewer_profiles(actions, items, keywords, users).collect()}
    assert abs(got[1].score - 3.0 / (math.log(2) + 1)) < 1e-12
    assert got[2].score == 3.0
    assert got[3].score == 0.0
    assert str(got[1].last_time) == "2026-05-04 00:00:00"


def test_word_vectors_reload_identically(spark, data_root):
    from pyspark.ml.feature import Word2VecModel
    data_dir = os.path.join(data_root, "sf0.001")
    model = recommend.train_word_vectors(recommend.tokenize_items(spark, data_dir))
    path = os.path.join(spark.sparkContext.getCheckpointDir(), "w2v-test")
    model.write().overwrite().save(path)
    a = {r.word: r.vector for r in recommend.word_vector_table(model).collect()}
    b = {r.word: r.vector for r in recommend.word_vector_table(Word2VecModel.load(path)).collect()}
    assert a == b and len(next(iter(a.values()))) == 128
    assert all(math.isfinite(x) for v in a.values() for x in v)


def test_click_model_quality_and_saved_scores(spark, data_root):
    from pyspark.ml.classification import LogisticRegressionModel
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array
    data_dir = os.path.join(data_root, "sf0.001")
    features = recommend.ranking_features(spark, data_dir).cache()
    model = recommend.train_click_model(features)
    path = os.path.join(spark.sparkContext.getCheckpointDir(), "ctr-test")
    model.write().overwrite().save(path)
    loaded = LogisticRegressionModel.load(path)
    assert loaded.intercept == model.intercept
    assert list(loaded.coefficients.toArray()) == list(model.coefficients.toArray())
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(loaded.transform(features))
    assert auc > 0.5
    # every saved-model score equals the logistic function of the trained weights
    w, b = model.coefficients.toArray(), model.intercept
    rows = (loaded.transform(features)
            .select(vector_to_array("features").alias("x"),
                    vector_to_array("probability")[1].alias("p")).collect())
    assert rows
    for r in rows:
        z = b + sum(wi * xi for wi, xi in zip(w, r.x) if xi)
        assert abs(r.p - 1.0 / (1.0 + math.exp(-z))) <= 1e-9 and 0 <= r.p <= 1
    scored = recommend.score_rows(loaded, features)
    assert scored.columns == ["sn", "item_id", "probability"]
    assert scored.count() == features.count()
    weights = recommend.model_weights(spark, model)
    assert weights.count() == len(model.coefficients) + 1
    features.unpersist()
