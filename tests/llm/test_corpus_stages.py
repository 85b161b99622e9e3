"""Each stage of the corpus preparation on small tables with odd rows, and repeated ids in the
learned operators.  All texts, credentials and labels here are made up for the tests."""
import random
from collections import Counter

import pytest

import corpus_pipeline
from kestrel.llm import quality, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, leaks int, taken long"


def sentence(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["ka", "lo", "mi", "ter", "sun", "bra", "vel"], k=3)) for _ in range(n))


@pytest.fixture
def docs(spark):
    """A table from (doc_id, text) pairs, with columns named like results of the operators."""
    def build(*rows, source="web"):
        return spark.createDataFrame([(i, t, "en", source, len(t or ""), "x", 7, -1) for i, t in rows], SCHEMA)
    return build


def kept(table):
    assert {"kept", "leaks", "taken"} <= set(table.columns)
    rows = table.collect()
    assert all((r.kept, r.leaks, r.taken) == ("x", 7, -1) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=lambda r: (r[0] is None, r))


def test_languages_drop_only_texts_without_letters(spark, docs):
    table = docs((1, sentence(1)), (2, None), (3, ""), (4, "12 34 !"), (None, sentence(2)), (5, sentence(3)))
    assert kept(corpus_pipeline.keep_known_languages(spark, table, "")) == [
        (1, sentence(1)), (5, sentence(3)), (None, sentence(2))]


def test_one_of_each_group_stays(spark, docs):
    near = sentence(1) + " more"
    table = docs((1, sentence(1)), (2, near), (3, sentence(3)), (3, sentence(3)), (4, None), (None, sentence(1)),
                 (6, sentence(3)), (6, sentence(6)), (7, sentence(6)))
    found = kept(corpus_pipeline.keep_one_of_each_group(spark, table, ""))
    assert found == sorted([(1, sentence(1)), (3, sentence(3)), (4, None), (6, sentence(3)), (6, sentence(6)),
                            (None, sentence(1))], key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))


def test_leaks_go_and_secrets_are_marked(spark, docs, tmp_path):
    spark.createDataFrame([(1, sentence(9, 15))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    table = docs((1, sentence(1)), (2, sentence(2) + " " + sentence(9, 15)), (None, sentence(3)), (4, None))
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, table, str(tmp_path))) == [
        (1, sentence(1)), (4, None), (None, sentence(3))]
    table = docs((1, "password = hunter22x end"), (2, sentence(2)), (3, None))
    found = {r.doc_id: r for r in corpus_pipeline.remove_secrets(spark, table, "").collect()}
    assert "hunter22x" not in found[1].text and found[1].n_chars == len(found[1].text)
    assert found[2].text == sentence(2) and found[3].text in (None, "")


def test_mix_takes_documents_without_an_id(spark, docs):
    table = docs(*[(i, sentence(i)) for i in range(20)], (None, sentence(50)), (None, sentence(51)), (99, None))
    found = corpus_pipeline.mix_to_weights(spark, table, "")
    assert set(kept(found)) == {*((i, sentence(i)) for i in range(20)), (None, sentence(50)), (None, sentence(51))}
    assert found.agg({"mix_taken": "sum"}).first()[0] == 22 * 60


@pytest.mark.parametrize("stage", [s for s in corpus_pipeline.STAGES], ids=lambda s: s[0])
def test_stages_take_an_empty_table(spark, docs, stage, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    table = docs((1, "x")).where("false")
    assert stage[1](spark, table, str(tmp_path)).count() == 0


def test_repeated_ids_train_once(spark, monkeypatch):
    texts = [(i, sentence(i)) for i in range(40)] + [(7, sentence(7))] * 60
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    seen = []
    monkeypatch.setattr(toxicity, "train", lambda positive, unlabelled, prior: seen.append(
        (len(positive), len(unlabelled))))
    labels = spark.createDataFrame([(i % 40, int(i % 40 < 10), int(i % 40 < 20)) for i in range(80)],
                                   "doc_id long, toxic int, quality int")
    toxicity.learn_toxicity(documents, labels)
    assert seen == [(10, 40)]
    monkeypatch.setattr(quality, "fit", lambda rows, marks, directions: Counter(marks.tolist()))
    statistics = documents.select("doc_id", "text").mapInArrow(quality._measure, f"doc_id long, {quality.SHAPE}")
    assert quality.learn_quality(statistics, labels) == {0.0: 20, 1.0: 20}
