"""Streaming jobs across restarts, on small made-up log files written by the test."""

import os
import tempfile

from kestrel.streaming import jobs


def _write_lines(spark, folder, name, lines):
    df = spark.createDataFrame([(i, None, l) for i, l in enumerate(lines)],
                               "seq bigint, received_at timestamp, line string")
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_running_word_count_survives_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(root, "in")
    os.makedirs(src)
    store, checkpoint = os.path.join(root, "store"), os.path.join(root, "ck")

    def stream():
        return spark.readStream.schema("seq bigint, received_at timestamp, line string") \
            .parquet(src + "/*")

    # made-up log lines
    _write_lines(spark, src, "a", ["GET / HTTP/1.0", "a - b", "a  a"])
    first = {r.word: r.cnt for r in jobs.running_word_counts(spark, stream(), store, checkpoint).collect()}
    assert first == {"GET": 1, "/": 1, "HTTP/1.0": 1, "a": 3, "b": 1}
    # restart with nothing new: no double counting
    again = {r.word: r.cnt for r in jobs.running_word_counts(spark, stream(), store, checkpoint).collect()}
    assert again == first
    # restart with a new file: counts continue from the checkpointed state
    _write_lines(spark, src, "b", ["a b", "-"])
    last = {r.word: r.cnt for r in jobs.running_word_counts(spark, stream(), store, checkpoint).collect()}
    assert last == {**first, "a": 4, "b": 2}


def test_blacklist_law(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    kept = jobs.blacklist_filter_actions(spark, data_dir)
    actions = spark.read.parquet(os.path.join(data_dir, "user_action.parquet"))
    removed = actions.where(actions.sn.isin("u1", "unknown", "u999999"))
    assert kept.count() + removed.count() == actions.count()


def test_rolling_archive_holds_every_row_once(spark, data_root):
    from kestrel.plans.traffic import load_valid_passes
    data_dir = os.path.join(data_root, "sf0.001")
    archived = jobs.rolling_pass_files(spark, data_dir)
    assert archived.count() == archived.select("seq").distinct().count()
    assert archived.count() == load_valid_passes(spark, data_dir).count()
    sample = archived.first()
    import datetime
    hour = datetime.datetime.fromtimestamp(sample.action_time / 1000, datetime.timezone.utc)
    assert sample.bucket == hour.strftime("%Y-%m-%d--%H")
