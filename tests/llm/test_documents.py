"""The text operators against brute-force versions on small tables, odd rows included.  All
texts, credentials and labels here are made up for the tests."""
import hashlib
import os
import random
import re

import numpy as np
import pytest

from kestrel.llm import (decontamination, language_id, near_duplicates, quality, repeated_passages, secrets,
                         source_mix, token_counts, toxicity, warc_audit)

SCHEMA = "doc_id long, text string, lang string, source string, score string, leaks int"
SPACE = r"[^\x20\x09-\x0D]+"


def invented(seed, n, syllables="ka lo mi ter sun bra vel dor pin wex"):
    draw = random.Random(seed)
    parts = syllables.split()
    return ["".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n)]


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "xx", f"s{i % 3}" if i % 5 else None, "clash", 1)
                                  for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base = invented(1, 300)
    edited = base[:100] + ["changed"] + base[101:]
    return [None, "", " \n\t ", "one", "One", "a b c d", "a b c d", " ".join(base), " ".join(base), " ".join(edited),
            " ".join(invented(2, 40)), "word " * 500, " ".join(invented(3, 60_000)), "é ü 漢字 \x1c x y z"]


def shingles(text):
    words = re.findall(SPACE, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark, odd_texts):
    variants = []
    for group in range(6):  # chains of ever more edits, around the limit
        words = invented(group + 10, 120)
        for step in range(12):
            words = list(words)
            words[(step * 17 + group) % 120] = f"edit{group}x{step}"
            variants.append(" ".join(words))
    texts = odd_texts + variants
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(component)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
        if before == component:
            break
    found = near_duplicates.near_duplicates(spark, table(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [
        (i, len(s), c, i == c) for i, (s, c) in enumerate(zip(sets, component))]


def test_token_counts_equal_the_library(spark, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = odd_texts + ["Don't we'll 'sup", "x<|endoftext|>y <|startoftext|>", "ΟΔΟΣ ½ ² 12345", "aaaaaaaaa" * 30]
    found = token_counts.token_counts(table(spark, texts), path).collect()
    for r in found:
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 2048)


def test_secret_patterns_and_redaction(spark):
    texts = [None, "", 'api_key = "abcdef123" and PASSWORD:short', "AKIA" + "Q7" * 8 + " " + "0f" * 14,
             "run 7f9Kq2LmZx81vBnT4wEr0aSd now", "sha256-7f9Kq2LmZx81vBnT4wEr0aSd", "averyveryverylongplainwordindeed"]
    found = {r.doc_id: r for r in secrets.secret_digests(table(spark, texts)).collect()}
    assert [(r.n_assign, r.n_access, r.n_hex, r.n_entropy) for _, r in sorted(found.items())] == [
        (0, 0, 0, 0), (0, 0, 0, 0), (1, 0, 0, 0), (0, 1, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert found[2].spans == "assign:0:20" and found[2].base_sha256 == hashlib.sha256(b"assign:0:20").hexdigest()
    clean = {r.doc_id: r.clean_text for r in secrets.find_secrets(table(spark, texts)).collect()}
    assert clean[0] is None and clean[4] == "run [entropy removed] now" and clean[6] == texts[6]


def test_window_entropy_equals_a_fresh_count():
    draw = random.Random(4)
    for _ in range(50):
        text = "".join(draw.choices("abc123XYZ789q", k=60))
        covered = set()
        for i in range(41):
            window = text[i:i + 20]
            shares = [window.count(c) / 20 for c in set(window)]
            limit = secrets.LIMITS["mixed" if set(window) - set("0123456789abcdefABCDEF") else "hex"]
            if re.search(r"\d", window) and re.search("[a-zA-Z]", window) and -sum(p * np.log2(p) for p in shares) >= limit:
                covered.update(range(i, i + 20))
        assert {i for a, b in secrets.random_spans(text) for i in range(a, b)} == covered


def test_quality_counts_match_brute_force(spark, odd_texts):
    texts = odd_texts + ["same line\nsame line\n\nother | # line\nsame line", " ".join(invented(5, 12) * 3)]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality.judge_quality(spark, table(spark, texts), labels).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(SPACE, text)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = {run: 0 for run in runs}
        for run in runs:
            counts[run] += 1
        repeated = {j for i, run in enumerate(runs) if counts[run] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if re.search(SPACE, line)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.kept == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_trees_are_monotonic_and_learn():
    from kestrel.llm.boosted_trees import fit
    draw = np.random.default_rng(0)
    rows = draw.random((3000, 3))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + 0.2 * draw.random(3000) > 0.7).astype(float)
    trees = fit(rows, labels, np.array([1, 0, -1]))
    assert ((trees.probability(rows) > 0.5) == labels).mean() > 0.9
    for feature, sign in ((0, 1), (2, -1)):
        grid = np.repeat(rows[:50, None], 40, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 40)
        assert (np.diff(trees.probability(grid.reshape(-1, 3)).reshape(50, 40), axis=1) * sign >= -1e-12).all()


def test_languages_of_held_out_texts(spark):
    kinds = {"aa": "ka lo mi ter sun", "bb": "ösch grü pft äng zul", "cc": "на ро ви сто пе"}
    texts = [(i, " ".join(invented(i, 30, kinds[lang])), lang) for i in range(60) for lang in [[*kinds][i % 3]]]
    known = spark.createDataFrame(texts[:30] + [(90, None, "aa"), (91, "x", None)], "doc_id long, text string, lang string")
    prototypes = language_id.learn_prototypes(known)
    rows = texts[30:] + [(92, None, "aa"), (93, "12 -- 3", "aa")]
    found = language_id.identify_languages(spark.createDataFrame(rows, known.schema), prototypes).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 90 else "und") and 0 <= r.score <= 1 for r in found)
    nothing = language_id.identify_languages(known, language_id.learn_prototypes(known.limit(0))).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_toxic_words_are_learned_from_positives_alone(spark):
    def text(i):
        words = invented(i, 80)
        return " ".join(words[:40] + ["zorbulok"] * (i % 5 == 0) + words[40:])
    documents = spark.createDataFrame([(i, text(i)) for i in range(1000)] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(500)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(documents.where("doc_id < 500"), labels)
    found = toxicity.score_toxicity(documents, model).where("doc_id >= 500").collect()
    assert len(found) == 502
    assert np.mean([r.predicted == (r.doc_id % 5 == 0 and r.doc_id < 5000) for r in found]) > 0.98


def test_benchmark_items_are_found_with_edits(spark):
    items = [(i, " ".join(invented(i + 50, 30))) for i in range(5)] + [(9, None), (8, "")]
    edited = items[1][1][:40] + "x" + items[1][1][41:]
    texts = [None, "", "clean " + " ".join(invented(99, 200)), "A! " + items[0][1].upper() + " b", "c " + edited + " d",
             items[2][1][:60]]
    found = decontamination.benchmark_matches(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [(m.item_id, m.edits) for m in r.leaks] for r in found.collect()} == {
        0: [], 1: [], 2: [], 3: [(0, 0)], 4: [(1, 1)], 5: []}


def test_closest_end_is_the_edit_distance():
    draw = random.Random(1)
    for _ in range(300):
        item, text = ("".join(draw.choices("abc", k=draw.randint(1, 14))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        assert decontamination.closest_end(decontamination.letter_masks(item), len(item), text)[0] == min(row)


def test_shared_passages_are_found(spark):
    shared, fuzzy = invented(200, 55), invented(201, 90)
    changed = [w if i % 30 != 29 else "other" for i, w in enumerate(fuzzy)]
    texts = [" ".join(invented(i + 300, 100)) for i in range(8)] + [None, "", "short text"]
    for i in (1, 3, 6):
        texts[i] += " " + " ".join(shared)
    texts[2] = " ".join(fuzzy) + " " + texts[2]
    texts[5] += " " + " ".join(changed)
    found = repeated_passages.repeated_passages(spark, table(spark, texts)).collect()
    groups = {frozenset((r.doc_id, r.other_id)) for r in found}
    assert set().union(*groups) == {1, 2, 3, 5, 6} and frozenset((2, 5)) in groups and len(groups) == 3
    assert {r.end - r.start for r in found if {r.doc_id, r.other_id} <= {1, 3, 6}} == {55}


def test_edited_passages_with_few_common_seeds_are_found(spark):
    texts = []
    for i in range(60):  # every eleventh word is changed, so that few word sequences stay whole
        passage = invented(i + 1000, 62, "ka lo mi ter sun bra vel dor pin wex zor qua")
        changed = [f"edit{i}x{j}" if j % 11 == 10 else w for j, w in enumerate(passage)]
        texts += [" ".join(invented(2 * i + k + 2000, 40) + part + invented(2 * i + k + 3000, 40))
                  for k, part in enumerate((passage, changed))]
    found = {(r.doc_id, r.other_id) for r in repeated_passages.repeated_passages(spark, table(spark, texts)).collect()}
    seeds = {}
    for r in table(spark, texts).select("doc_id", "text").mapInArrow(repeated_passages._seeds, repeated_passages._SEEDS).collect():
        seeds.setdefault(r.doc_id, set()).add(r.seed)
    meeting = {i for i in range(60) if seeds[2 * i] & seeds[2 * i + 1]}
    assert len(meeting) > 30 and {min(pair) // 2 for pair in found} == meeting


def test_passages_of_lines_that_stand_alone_elsewhere_are_found(spark):
    texts, pairs = [], set()
    for i in range(20):
        lines = [" ".join(invented(4 * i + k + 5000, 30)) for k in range(2)]
        texts += lines  # shorter than the two documents that share the whole passage
        pairs.add((len(texts), len(texts) + 1))
        texts += [" ".join(invented(2 * i + k + 6000, 40) + lines) for k in range(2)]
    found = repeated_passages.repeated_passages(spark, table(spark, texts)).collect()
    assert {tuple(sorted((r.doc_id, r.other_id))) for r in found} == pairs
    assert all(r.end - r.start == r.matched == 60 for r in found)


def test_every_copy_of_a_passage_in_a_document_is_found(spark):
    shared = invented(7000, 60)
    own = [invented(i + 7001, 40) for i in range(6)]
    twice = own[0] + shared + own[1] + shared + own[2]
    for once in (own[3] + shared + own[4], own[3] + shared + own[4] * 6):  # a shorter and a longer document
        texts = [" ".join(twice), " ".join(once)]
        found = repeated_passages.repeated_passages(spark, table(spark, texts)).collect()
        places = {(r.doc_id, r.start, r.end) for r in found} | {(r.other_id, r.other_start, r.other_end) for r in found}
        assert places == {(0, 40, 100), (0, 140, 200), (1, 40, 100)}


def test_mix_takes_near_targets(spark):
    texts = [" ".join(invented(i, 20 + i % 50)) for i in range(600)] + [None, ""]
    rows = source_mix.mix_sources(spark, table(spark, texts)).collect()
    assert len(rows) == 602 and all(r.taken <= 3 * r["size"] for r in rows)
    targets = {}
    for r in rows:
        key = (r.source_size, r.target)
        targets[key] = targets.get(key, 0) + r.taken
    assert len(targets) == 4 and all(abs(t - taken) <= 0.01 * t + 5 for (_, t), taken in targets.items())
    assert rows and sorted(map(tuple, rows), key=str) == sorted(
        map(tuple, source_mix.mix_sources(spark, table(spark, texts)).collect()), key=str)


def test_audit_finds_every_damaged_record(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"https://site{i}.test/", f"<p>{'text ' * (i % 900)}</p>\r\n\r\n") for i in range(300)]
                                  + [(300, None, None)], "page_id long, url string, html string")
    records = warc_audit.pack_archives(pages, 100).orderBy("archive", "offset").collect()
    files = {}
    for r in records:
        files[r.archive] = files.get(r.archive, b"") + r.record.encode()
    for name, data in files.items():
        (tmp_path / f"{name}.warc").write_bytes(data)
    left = warc_audit.read_archives(spark, str(tmp_path))
    assert {(r.archive, r.offset): bytes(r.record) for r in left.collect()} == {
        (f"{r.archive}.warc", r.offset): r.record.encode() for r in records}
    lost, changed = records[5], records[-3]
    right = spark.createDataFrame([(f"{r.archive}.warc", r.offset, (r.record + "!" if r is changed else r.record).encode())
                                   for r in records if r is not lost], "archive string, offset long, record binary")
    assert {(r.archive, r.offset, r.status) for r in warc_audit.audit_replicas(spark, left, right).collect()} == {
        (f"{lost.archive}.warc", lost.offset, "missing"), (f"{changed.archive}.warc", changed.offset, "changed")}
    assert not warc_audit.audit_replicas(spark, left, left).collect()


def test_empty_tables(spark):
    none = table(spark, ["x"]).limit(0)
    assert not near_duplicates.near_duplicates(spark, none).collect()
    assert not repeated_passages.repeated_passages(spark, none).collect()
    assert not source_mix.mix_sources(spark, none).collect()
    assert not quality.judge_quality(spark, none, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert not toxicity.score_toxicity(none, toxicity.learn_toxicity(none, spark.createDataFrame([], "doc_id long, toxic int"))).collect()
