"""Video recommendation: catalogue keywords, item similarity, viewer profiles, recall
and click-model features.

The catalogue chain is tokens -> vocabulary with idf -> TF-IDF and TextRank keywords
-> merged keywords -> item vectors -> similar items; the viewer chain is actions ->
profiles -> content and collaborative recall, and profiles -> feature dictionaries ->
click features -> logistic click model.  Every step is a DataFrame function; the job
functions taking ``(spark, data_dir)`` compose them from the catalogue tables and
write the tables other jobs read.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import utc_timestamp
from kestrel.operators.ordering import global_row_number, task_count
from kestrel.session import work_path
from kestrel.sources.tables import read_table

# tokens: runs of ASCII letters and digits, and runs of CJK unified ideographs
# (U+4E00..U+9FFF), which become overlapping two-character pieces
TOKEN_RUN = r"[a-z0-9]+|[一-鿿]+"
HAN_RUN = r"^[一-鿿]"
VOCAB_SIZE = 1000
TOP_KEYWORDS = 10
ITEMS_PER_TASK = 2_000
COOCCURRENCE_WINDOW = 5
TEXTRANK_DAMPING = 0.85
TEXTRANK_MAX_ROUNDS = 200
TEXTRANK_TOLERANCE = 0.001
TEXTRANK_ROWS = 200_000
PROFILE_AS_OF = "2026-05-06 00:00:00"
ACTION_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
DAY_MS = 86_400_000
ANONYMOUS_VIEWER = "unknown"


# ---------------------------------------------------------------------------
# tokens and vocabulary

def item_tokens(items: DataFrame) -> DataFrame:
    """(item_id, words): desc, title and name joined by spaces, lower-cased; Latin runs
    are words and Han runs give their overlapping two-character pieces, in order.

    A catalogue is small on disk, so one task may read all of it, but each text takes much
    work here and in later steps; the items are therefore dealt out first."""
    text = F.lower(F.concat_ws(" ", "desc", "title", "name"))
    runs = F.regexp_extract_all("text", F.lit(TOKEN_RUN), 0)

    def pieces(run: Column) -> Column:
        bigrams = F.transform(F.sequence(F.lit(1), F.length(run) - 1),
                              lambda i: run.substr(i, F.lit(2)))
        return F.when(run.rlike(HAN_RUN) & (F.length(run) > 1), bigrams).otherwise(F.array(run))

    tasks = task_count(items.sparkSession, items.count(), ITEMS_PER_TASK)
    texts = items.select("id", text.alias("text")).repartition(tasks, "id")
    return texts.select(F.col("id").alias("item_id"),
                        F.flatten(F.transform(runs, pieces)).alias("words"))


def tokenize_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue item's ordered word list from its description, title and name."""
    return item_tokens(read_table(spark, data_dir, "item_info"))


TOKENIZE_ITEMS_SQL = r"""
WITH r AS (SELECT id, regexp_extract_all(lower(concat_ws(' ', "desc", title, name)), '[a-z0-9]+|[\x{4e00}-\x{9fff}]+') AS runs
           FROM item_info)
SELECT id AS item_id,
       flatten(list_transform(runs, lambda x: CASE WHEN regexp_matches(x, '^[\x{4e00}-\x{9fff}]') AND length(x) > 1
                                         THEN list_transform(range(1, length(x)), lambda i: substr(x, i, 2))
                                         ELSE [x] END)) AS words
FROM r
"""

TOKENS_CTE = "tokens AS (" + TOKENIZE_ITEMS_SQL + ")"


def term_counts(tokens: DataFrame) -> DataFrame:
    """(item_id, word, tf): occurrences of each word in each item."""
    return (tokens.select("item_id", F.explode("words").alias("word"))
            .groupBy("item_id", "word").agg(F.count(F.lit(1)).alias("tf")))


def keyword_vocabulary(tokens: DataFrame, vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """(idx, word, idf) for the ``vocab_size`` words with most occurrences (ties by
    word); idf = ln((N + 1) / (df + 1)) over the N items."""
    n_items = tokens.count()
    stats = term_counts(tokens).groupBy("word").agg(F.sum("tf").alias("tc"),
                                                    F.count(F.lit(1)).alias("df"))
    order = [F.desc("tc"), F.asc("word")]
    top = stats.orderBy(*order).limit(vocab_size)
    return top.select(
        (F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("idx"), "word",
        F.log((F.lit(n_items + 1.0)) / (F.col("df") + 1)).alias("idf"))


def keyword_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyword_idf table (a fresh snapshot) and return it."""
    vocab = keyword_vocabulary(tokenize_items(spark, data_dir))
    path = work_path(spark, "keyword_idf")
    vocab.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


KEYWORD_IDF_SQL = f"""
WITH {TOKENS_CTE},
n AS (SELECT count(*) AS n FROM tokens),
tf AS (SELECT item_id, word, count(*) AS tf FROM (SELECT item_id, unnest(words) AS word FROM tokens) GROUP BY 1, 2),
s AS (SELECT word, sum(tf) AS tc, count(*) AS df FROM tf GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY tc DESC, word) - 1 AS INTEGER) AS idx, word,
       ln((n.n + 1.0) / (df + 1)) AS idf
FROM s, n QUALIFY idx < 1000
"""


def tfidf_scores(tokens: DataFrame, vocab: DataFrame) -> DataFrame:
    """(item_id, word, tfidf) for vocabulary words; the vocabulary has at most
    ``vocab_size`` rows, so it is broadcast."""
    return (term_counts(tokens).join(F.broadcast(vocab.select("word", "idf")), "word")
            .select("item_id", "word", (F.col("tf") * F.col("idf")).alias("tfidf")))


def top_per_item(df: DataFrame, score: str, k: int = TOP_KEYWORDS) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc(score), "word"))
    return df.withColumn("rnk", rank).where(F.col("rnk") <= k)


def tfidf_top_keywords(tokens: DataFrame, vocab: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    return top_per_item(tfidf_scores(tokens, vocab), "tfidf", k).select(
        "item_id", "word", "tfidf", "rnk")


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten keywords per item by term count times idf; writes keyword_tfidf."""
    tokens = tokenize_items(spark, data_dir)
    top = tfidf_top_keywords(tokens, keyword_vocabulary(tokens))
    path = work_path(spark, "keyword_tfidf")
    top.write.parquet(path)
    return spark.read.parquet(path)


def _tfidf_sql() -> str:
    return f"""
WITH {TOKENS_CTE},
n AS (SELECT count(*) AS n FROM tokens),
tf AS (SELECT item_id, word, count(*) AS tf FROM (SELECT item_id, unnest(words) AS word FROM tokens) GROUP BY 1, 2),
s AS (SELECT word, sum(tf) AS tc, count(*) AS df FROM tf GROUP BY word),
vocab AS (SELECT word, ln((n.n + 1.0) / (df + 1)) AS idf FROM s, n
          QUALIFY row_number() OVER (ORDER BY tc DESC, word) <= 1000)
SELECT item_id, word, tfidf, CAST(rnk AS INTEGER) AS rnk FROM (
  SELECT tf.item_id, tf.word, tf.tf * vocab.idf AS tfidf,
         row_number() OVER (PARTITION BY tf.item_id ORDER BY tf.tf * vocab.idf DESC, tf.word) AS rnk
  FROM tf JOIN vocab ON tf.word = vocab.word) WHERE rnk <= 10
"""


TFIDF_KEYWORDS_SQL = _tfidf_sql()


# ---------------------------------------------------------------------------
# word graphs and TextRank

def cooccurrence_edges(tokens: DataFrame, window: int = COOCCURRENCE_WINDOW) -> DataFrame:
    """(item_id, word_a, word_b), word_a < word_b: different words at most ``window - 1``
    positions apart.  Pairs are generated inside each item's array, so long texts are
    never copied once per token."""
    def follow(w, i):
        return F.transform(F.sequence(F.lit(1), F.lit(window - 1)),
                           lambda k: F.struct(w.alias("a"), F.get(F.col("words"), i + k).alias("b")))
    pairs = tokens.select("item_id", F.explode(F.flatten(F.transform("words", follow))).alias("p"))
    return (pairs.where(F.col("p.b").isNotNull() & (F.col("p.a") != F.col("p.b")))
            .select("item_id", F.least("p.a", "p.b").alias("word_a"),
                    F.greatest("p.a", "p.b").alias("word_b"))
            .distinct())


def cooccurrence_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the undirected graph of different words within five tokens of each other."""
    return cooccurrence_edges(tokenize_items(spark, data_dir))


COOCCURRENCE_GRAPH_SQL = f"""
WITH {TOKENS_CTE},
p AS (SELECT item_id, unnest(words) AS w, generate_subscripts(words, 1) AS pos FROM tokens)
SELECT DISTINCT a.item_id, least(a.w, b.w) AS word_a, greatest(a.w, b.w) AS word_b
FROM p a JOIN p b ON a.item_id = b.item_id AND b.pos - a.pos BETWEEN 1 AND 4
WHERE a.w <> b.w
"""


TEXTRANK_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("word", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def _textrank_items(rows):
    """TextRank of the word graphs of many whole items at once: rows are edges (word_a, word_b)
    and node rows (word_a, null).  Scores start at 0; every round s = (1 - d) + d * sum of the
    neighbours' s / degree, until the largest change within an item is within the tolerance."""
    import numpy as np
    import pyarrow as pa
    coded = pa.chunked_array(rows["word_a"].chunks + rows["word_b"].chunks).combine_chunks().dictionary_encode()
    words = len(coded.dictionary)
    word_a, word_b = np.split(coded.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64), 2)
    items, item = np.unique(rows["item_id"].to_numpy(), return_inverse=True)
    edge = word_b >= 0
    nodes, node = np.unique(np.concatenate([item * words + word_a, (item * words + word_b)[edge]]), return_inverse=True)
    a, b = node[:len(item)][edge], node[len(item):]
    src, dst = np.concatenate([a, b]), np.concatenate([b, a])
    n, owner = len(nodes), nodes // words
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    degree = np.bincount(src, minlength=n).astype(float)
    scores, moving = np.zeros(n), np.ones(len(items), dtype=bool)
    for _ in range(TEXTRANK_MAX_ROUNDS):
        share = np.divide(scores, degree, out=np.zeros(n), where=degree > 0)
        new = (1 - TEXTRANK_DAMPING) + TEXTRANK_DAMPING * np.bincount(
            dst, weights=share[src], minlength=n)
        new = np.where(moving[owner], new, scores)
        moving &= np.maximum.reduceat(np.abs(new - scores), first) > TEXTRANK_TOLERANCE
        scores = new
        if not moving.any():
            break
        going = moving[owner[src]]
        src, dst = src[going], dst[going]
    return pa.RecordBatch.from_arrays(
        [pa.array(items[owner]), coded.dictionary.take(pa.array(nodes % words)), pa.array(scores)],
        names=["item_id", "word", "score"])


def _textrank_batches(batches):
    """``_textrank_items`` over rows sorted by item, about ``TEXTRANK_ROWS`` at a time; the last
    item of each part waits for its other rows."""
    import numpy as np
    import pyarrow as pa
    held, n, enough = [], 0, TEXTRANK_ROWS
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= enough:
            rows = pa.Table.from_batches(held)
            ids = rows["item_id"].to_numpy()
            whole = int(np.searchsorted(ids, ids[-1]))
            if whole:
                yield _textrank_items(rows.slice(0, whole))
            held, n = rows.slice(whole).to_batches(), n - whole
            enough = max(TEXTRANK_ROWS, 2 * n)
    if n:
        yield _textrank_items(pa.Table.from_batches(held))


def textrank_scores(tokens: DataFrame, edges: DataFrame) -> DataFrame:
    """(item_id, word, score) for every distinct word of every item.  Items are
    distributed across tasks, which iterate the small graphs of many items together."""
    nodes = tokens.select("item_id", F.explode(F.array_distinct("words")).alias("word_a"),
                          F.lit(None).cast("string").alias("word_b"))
    return (edges.select("item_id", "word_a", "word_b").unionByName(nodes)
            .repartition("item_id").sortWithinPartitions("item_id").mapInArrow(_textrank_batches, TEXTRANK_SCHEMA))


def textrank_top_keywords(tokens: DataFrame, edges: DataFrame, vocab: DataFrame,
                          k: int = TOP_KEYWORDS) -> DataFrame:
    """Top ``k`` words per item by TextRank score times idf (the score alone outside the
    vocabulary)."""
    scored = (textrank_scores(tokens, edges)
              .join(F.broadcast(vocab.select("word", "idf")), "word", "left")
              .withColumn("weight", F.col("score") * F.coalesce("idf", F.lit(1.0))))
    return top_per_item(scored, "weight", k).select("item_id", "word", "weight", "rnk")


def textrank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten TextRank keywords per item; writes the keyword_tr table."""
    tokens = tokenize_items(spark, data_dir)
    top = textrank_top_keywords(tokens, cooccurrence_edges(tokens), keyword_vocabulary(tokens))
    path = work_path(spark, "keyword_tr")
    top.write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# merged keywords and item profile

def merged_keyword_sets(tfidf_top: DataFrame, textrank_top: DataFrame) -> DataFrame:
    """Distinct sorted union of both keyword sets, for items present in both.  Each side
    is reduced to one set per item before the join."""
    a = tfidf_top.groupBy("item_id").agg(F.collect_set("word").alias("_a"))
    b = textrank_top.groupBy("item_id").agg(F.collect_set("word").alias("_b"))
    return a.join(b, "item_id").select(
        "item_id", F.array_sort(F.array_union("_a", "_b")).alias("keywords"))


class Catalogue:
    """The catalogue chain of one data folder, shared by the jobs that need it.

    Each stage that several later stages read (tokens, vocabulary, TF-IDF scores, the
    two keyword tables, merged keywords) is written once as Parquet under the run's
    work folder and read back: later stages reuse it instead of recomputing it, and the
    lineage is cut at each published table."""

    def __init__(self, spark: SparkSession, data_dir: str, materialize: bool = True):
        self.spark = spark
        self._root = work_path(spark, "catalogue") if materialize else None
        self.items = read_table(spark, data_dir, "item_info")
        self.tokens = self._keep("tokens", item_tokens(self.items))
        self.vocab = self._keep("keyword_idf", keyword_vocabulary(self.tokens))
        self.tfidf = self._keep("tfidf_scores", tfidf_scores(self.tokens, self.vocab))
        self.tfidf_top = top_per_item(self.tfidf, "tfidf").select("item_id", "word", "tfidf", "rnk")
        self.edges = cooccurrence_edges(self.tokens)
        self.textrank_top = self._keep("keyword_tr", textrank_top_keywords(
            self.tokens, self.edges, self.vocab))
        self.keywords = self._keep("item_keyword",
                                   merged_keyword_sets(self.tfidf_top, self.textrank_top))

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        if self._root is None:
            return df
        path = f"{self._root}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def merge_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged keywords per item; writes the item_keyword table."""
    merged = Catalogue(spark, data_dir).keywords
    path = work_path(spark, "item_keyword")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def item_profile_rows(keywords: DataFrame, items: DataFrame) -> DataFrame:
    catalogue = items.drop("keywords").withColumnRenamed("id", "item_id")
    return keywords.join(catalogue, "item_id").select(
        "item_id", "keywords", "create_date", "air_date", "length", "content_model", "area",
        "language", "quality", "is_3d")


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the item profile table with merged keywords plus catalogue fields."""
    cat = Catalogue(spark, data_dir)
    path = work_path(spark, "item_profile")
    item_profile_rows(cat.keywords, cat.items).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# word vectors, item vectors and similar items

def train_word_vectors(tokens: DataFrame, size: int = 128, window: int = 5, min_count: int = 3,
                       max_iter: int = 5, seed: int = 42, partition_rows: int = 5_000):
    """Skip-gram vectors, trained side by side on parts of about ``partition_rows`` texts
    whose updates are joined after every pass."""
    from pyspark.ml.feature import Word2Vec
    partitions = tokens.count() // partition_rows + 1
    return Word2Vec(vectorSize=size, windowSize=window, minCount=min_count, maxIter=max_iter,
                    seed=seed, numPartitions=partitions, inputCol="words",
                    outputCol="_vec").fit(tokens)


def word_vector_table(model) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 128-dimensional skip-gram word vectors on the catalogue tokens, save the
    model for later jobs and return the vectors of the reloaded model."""
    from pyspark.ml.feature import Word2VecModel
    model = train_word_vectors(tokenize_items(spark, data_dir))
    path = work_path(spark, "word2vec")
    model.write().overwrite().save(path)
    return word_vector_table(Word2VecModel.load(path))


def keyword_item_vectors(keywords: DataFrame, tfidf: DataFrame, word_vecs: DataFrame,
                         vocab: DataFrame) -> DataFrame:
    """(item_id, vector): one slot per vocabulary word; a keyword's slot holds its TF-IDF
    weight (else 1) times the mean of its word vector (the weight alone without one)."""
    size = vocab.count()
    means = word_vecs.select("word", (F.aggregate("vector", F.lit(0.0), lambda a, x: a + x)
                                      / F.size("vector")).alias("_mean"))
    slots = (keywords.select("item_id", F.explode("keywords").alias("word"))
             .join(tfidf.select("item_id", "word", "tfidf"), ["item_id", "word"], "left")
             .join(means, "word", "left")
             .join(F.broadcast(vocab.select("word", "idx")), "word")
             .withColumn("_w", F.coalesce("tfidf", F.lit(1.0)))
             .withColumn("_value", F.when(F.col("_mean").isNull(), F.col("_w"))
                         .otherwise(F.col("_w") * F.col("_mean"))))
    # the slots are small and the vectors are not, so items are dealt out by their number
    tasks = task_count(keywords.sparkSession, keywords.count(), ITEMS_PER_TASK)
    per_item = slots.repartition(tasks, "item_id").groupBy("item_id").agg(
        F.collect_list("idx").alias("idx"), F.collect_list("_value").alias("value"))
    return per_item.mapInArrow(lambda batches: _filled_vectors(batches, size), "item_id long, vector array<double>")


def _filled_vectors(batches, size: int, rows: int = 1_000):
    """(item_id, vector) from items with their filled slots (item_id, idx, value), ``rows`` at a time."""
    import numpy as np
    import pyarrow as pa
    for part in (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows)):
        ids, idx, value = part.columns
        vectors = np.zeros((len(ids), size))
        vectors[np.repeat(np.arange(len(ids)), idx.value_lengths()), idx.flatten()] = value.flatten()
        ends = pa.array(np.arange(len(ids) + 1) * size, pa.int32())
        yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(ends, vectors.ravel())], ["item_id", "vector"])


def stored_item_vectors(cat: Catalogue) -> DataFrame:
    """The item vectors of a catalogue, written once for all later steps that read them."""
    path = work_path(cat.spark, "item_vectors")
    vecs = word_vector_table(train_word_vectors(cat.tokens))
    keyword_item_vectors(cat.keywords, cat.tfidf, vecs, cat.vocab).write.parquet(path)
    return cat.spark.read.parquet(path)


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one vector per item over the keyword vocabulary."""
    return stored_item_vectors(Catalogue(spark, data_dir))


def similar_item_pairs(vectors: DataFrame, max_dist: float = 1.0, orders: int = 8, nearest: int = 16,
                       seed: int = 42) -> DataFrame:
    """(item_id, other_id, distance): pairs of different items within ``max_dist``, both ways.

    Items are sorted by several random projections, and each is compared with the next
    ``nearest`` items of every order that lie within ``max_dist`` there; no pair is farther apart
    in a projection than in space.  So all pairs are found where items are few, and among many
    alike ones the nearest, at a cost that grows with the items and not with their pairs."""
    from pyspark.ml.feature import BucketedRandomProjectionLSH
    from pyspark.ml.functions import array_to_vector, vector_to_array
    spark, grain = vectors.sparkSession, 1e-6
    slots = F.filter(F.transform("vector", lambda x, i: F.struct(i.alias("i"), x.alias("x"))), lambda s: s["x"] != 0)
    path = work_path(spark, "item_slots")
    vectors.select("item_id", F.map_from_entries(slots).alias("slots"),
                   F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x).alias("square")).write.parquet(path)
    items = spark.read.parquet(path)

    v = vectors.select("item_id", array_to_vector("vector").alias("features"))
    # buckets of a tiny width are the projections themselves
    lsh = BucketedRandomProjectionLSH(inputCol="features", outputCol="_hashes", bucketLength=grain,
                                      numHashTables=orders, seed=seed).fit(v)
    placed = lsh.transform(v).select("item_id", F.posexplode("_hashes").alias("order", "at")).select(
        "item_id", "order", (vector_to_array("at")[0] * grain).alias("at"))
    path = work_path(spark, "item_orders")
    global_row_number(placed, ["order", "at", "item_id"], "place").write.parquet(path)
    placed = spark.read.parquet(path)
    following = placed.select(F.col("item_id").alias("a"), F.col("order").alias("order_a"), F.col("at").alias("at_a"),
                              F.explode(F.sequence(F.col("place") + 1, F.col("place") + nearest)).alias("place"))
    pairs = (following.join(placed, "place")
             .where((F.col("order") == F.col("order_a")) & (F.col("at") - F.col("at_a") <= max_dist + 2 * grain))
             .select(F.least("a", "item_id").alias("a"), F.greatest("a", "item_id").alias("b")).distinct())

    def side(name: str) -> DataFrame:
        return items.select(F.col("item_id").alias(name), F.col("slots").alias(f"slots_{name}"),
                            F.col("square").alias(f"square_{name}"))

    product = F.aggregate(F.map_entries("slots_a"), F.lit(0.0), lambda s, e: s + e["value"] * F.coalesce(
        F.element_at("slots_b", e["key"]), F.lit(0.0)))
    distance = F.sqrt(F.greatest(F.lit(0.0), F.col("square_a") + F.col("square_b") - 2 * product))
    near = (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", distance.alias("distance"))
            .where(F.col("distance") < max_dist))
    both = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")),
                             F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    return near.select(both.alias("p"), "distance").select(
        F.col("p.x").alias("item_id"), F.col("p.y").alias("other_id"), "distance")


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the similarity table and return it."""
    path = work_path(spark, "similarity")
    similar_item_pairs(item_vectors(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# viewer profiles

def viewer_profiles(actions: DataFrame, items: DataFrame, keywords: DataFrame, users: DataFrame,
                    as_of: str = PROFILE_AS_OF) -> DataFrame:
    """Per viewer and item: the best interest score (watch share with age decay), the
    latest view time, the item's keywords and the viewer's province and city.

    A view scores 10 * duration / length * decay when duration < length, else 0, with
    decay = 1 / (ln(days) + 1) when older than a day, else days.  Unparsable times count
    as the epoch.  Actions are reduced per (viewer, item) before the dimension joins."""
    as_of_ms = int(datetime.datetime.strptime(as_of, "%Y-%m-%d %H:%M:%S")
                   .replace(tzinfo=datetime.timezone.utc).timestamp() * 1000)
    lengths = items.select(F.col("id").alias("item_id"), "length").where(F.col("length") > 0)
    views = actions.where(F.col("duration") >= 0).join(lengths, "item_id")
    seen = F.coalesce(utc_timestamp(F.col("time"), ACTION_TIME_PATTERN),
                      F.timestamp_seconds(F.lit(0)))
    age = F.lit(as_of_ms) - F.unix_millis(seen)
    days = F.floor(age / F.lit(DAY_MS))
    decay = F.when(days > 1, 1.0 / (F.log(days) + 1.0)).otherwise(days.cast("double"))
    score = F.when(F.col("duration") < F.col("length"),
                   F.lit(10.0) * F.col("duration") / F.col("length") * decay).otherwise(F.lit(0.0))
    best = (views.select("sn", "item_id", score.alias("_score"), seen.alias("_seen"))
            .groupBy("sn", "item_id").agg(F.max("_score").alias("score"),
                                          F.max("_seen").alias("last_time")))
    return (best.join(keywords, "item_id").join(users.select("sn", "province", "city"), "sn")
            .select("sn", "item_id", "score", "last_time", "keywords", "province", "city"))


def profile_inputs(spark: SparkSession, data_dir: str, materialize: bool = False
                   ) -> tuple[Catalogue, DataFrame]:
    cat = Catalogue(spark, data_dir, materialize)
    profile = viewer_profiles(read_table(spark, data_dir, "user_action"), cat.items,
                              cat.keywords, read_table(spark, data_dir, "user_info"))
    if materialize:
        path = work_path(spark, "viewer_profiles")
        profile.write.parquet(path)
        profile = spark.read.parquet(path)
    return cat, profile


def user_profile(spark: SparkSession, data_dir: str, current: str | None = None) -> DataFrame:
    """Upsert viewer profiles, keyed by viewer and item, into the profile store at
    ``current`` (None: an empty one); return the new snapshot."""
    from kestrel.sources.files import upsert_keyed
    _, profile = profile_inputs(spark, data_dir)
    return upsert_keyed(spark, current, profile, ["sn", "item_id"], "last_time",
                        work_path(spark, "profile_store"))


# ---------------------------------------------------------------------------
# recall

def append_history(spark: SparkSession, recalled: DataFrame, history_path: str) -> DataFrame:
    """Append (sn, item_id) pairs to the cumulative recommendation history."""
    recalled.select("sn", "item_id").write.mode("append").parquet(history_path)
    return spark.read.parquet(history_path)


def content_candidates(actions: DataFrame, items: DataFrame, similar: DataFrame,
                       history: DataFrame | None) -> DataFrame:
    """Neighbours of items a viewer partly watched (0.1 < share < 1), minus the viewer's
    history; the anonymous viewer is skipped."""
    lengths = items.select(F.col("id").alias("item_id"), "length").where(F.col("length") > 0)
    share = F.col("duration") / F.col("length")
    watched = (actions.where(F.col("sn") != ANONYMOUS_VIEWER).join(lengths, "item_id")
               .where((share > 0.1) & (share < 1)).select("sn", "item_id").distinct())
    recs = (watched.join(similar.select("item_id", "other_id"), "item_id")
            .select("sn", F.col("other_id").alias("item_id")).distinct())
    if history is not None:
        recs = recs.join(history.select("sn", "item_id"), ["sn", "item_id"], "left_anti")
    return recs


def content_recall(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Items like those that a viewer partly watched, minus the recommendation history at
    the path ``history`` (None: start a new one); the recalled pairs are appended to the
    history and the recall table is returned."""
    cat = Catalogue(spark, data_dir, materialize=True)
    similar = similar_item_pairs(stored_item_vectors(cat))
    recs = content_candidates(read_table(spark, data_dir, "user_action"), cat.items, similar,
                              spark.read.parquet(history) if history else None)
    path = work_path(spark, "content_recall")
    recs.write.parquet(path)
    append_history(spark, spark.read.parquet(path), history or work_path(spark, "recall_history"))
    return spark.read.parquet(path)


def dense_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """(col, out): each distinct value with a contiguous id from 0, in value order."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    return global_row_number(distinct, [col], "_pos").select(
        col, (F.col("_pos") - 1).cast("int").alias(out))


def als_recommendations(profile: DataFrame, history: DataFrame | None, k: int = 10,
                        rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = 42):
    """Explicit ALS on profile scores, one factor per viewer; each viewer's top ``k``
    items minus history.  Returns (recommendations, model, ratings).  Factors are kept under
    contiguous ids, because item ids can be larger than the integers that ALS takes."""
    from pyspark.ml.recommendation import ALS
    viewers, items = dense_ids(profile, "sn", "uid"), dense_ids(profile, "item_id", "iid")
    ratings = profile.join(viewers, "sn").join(items, "item_id").select(
        "uid", "iid", F.col("score").cast("float").alias("score"))
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="uid", itemCol="iid",
                ratingCol="score", implicitPrefs=False, seed=seed,
                coldStartStrategy="drop").fit(ratings)
    top = model.recommendForAllUsers(k).select("uid", F.explode("recommendations").alias("r"))
    recs = top.select("uid", "r.iid", F.col("r.rating").alias("predicted")).join(viewers, "uid").join(
        items, "iid").select("sn", "item_id", "predicted")
    if history is not None:
        recs = recs.join(history.select("sn", "item_id"), ["sn", "item_id"], "left_anti")
    return recs, model, ratings


def als_recall(spark: SparkSession, data_dir: str, history: str | None = None) -> DataFrame:
    """Collaborative recall, minus the recommendation history at the path ``history`` (None:
    start a new one); the pairs are written as the recall table and appended to the history."""
    _, profile = profile_inputs(spark, data_dir, materialize=True)
    recs, _, _ = als_recommendations(profile, spark.read.parquet(history) if history else None)
    path = work_path(spark, "als_recall")
    recs.write.parquet(path)
    append_history(spark, spark.read.parquet(path), history or work_path(spark, "recall_history"))
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# ranking features

def feature_dictionary(profile: DataFrame) -> DataFrame:
    """(kind, value, idx): contiguous ids per kind ('keyword', 'province', 'city') in
    byte order of value, from one global order over (kind, value)."""
    values = (profile.select(F.lit("keyword").alias("kind"), F.explode("keywords").alias("value"))
              .unionByName(profile.select(F.lit("province").alias("kind"),
                                          F.col("province").alias("value")))
              .unionByName(profile.select(F.lit("city").alias("kind"), F.col("city").alias("value")))
              .where(F.col("value").isNotNull()).distinct())
    numbered = global_row_number(values, ["kind", "value"], "_pos")
    starts = numbered.groupBy("kind").agg(F.min("_pos").alias("_start"))
    return numbered.join(F.broadcast(starts), "kind").select(
        "kind", "value", (F.col("_pos") - F.col("_start")).cast("int").alias("idx"))


def feature_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shared feature dictionary used by both feature jobs; return it."""
    _, profile = profile_inputs(spark, data_dir)
    path = work_path(spark, "feature_dictionary")
    feature_dictionary(profile).write.parquet(path)
    return spark.read.parquet(path)


def click_label(duration: Column, length: Column) -> Column:
    return ((duration >= length) | (duration / length > 0.1)).cast("double")


def _nominal(col: str, size: int) -> Column:
    """An index column tagged as a nominal attribute with ``size`` values, so that the
    one-hot encoder knows its width without a fitting pass."""
    return F.col(col).alias(col, metadata={"ml_attr": {"type": "nominal", "num_vals": size,
                                                        "name": col}})


def assemble_features(rows: DataFrame, item_vecs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``rows`` (sn, item_id, score, province, city, keywords and others) with the click model's
    ``features`` in place of the last four: the item vector, one-hot province, one-hot city,
    and the keyword slots holding the score.  What is null or unknown counts as zeros.
    Vectors are assembled JVM-side by ML transformers.  An item vector has a slot per vocabulary
    word and few filled ones, so it is made sparse before it joins the rows."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import (CountVectorizerModel, Interaction, OneHotEncoder,
                                    VectorAssembler, VectorSizeHint)
    from pyspark.ml.functions import array_to_vector

    def kind(k: str) -> DataFrame:
        return dictionary.where(F.col("kind") == k).select("value", "idx")

    n_prov, n_city = kind("province").count(), kind("city").count()
    keywords = [r[0] for r in kind("keyword").orderBy("idx").select("value").collect()]
    widest = item_vecs.agg(F.max(F.size("vector"))).first()[0] or 0
    sized = VectorSizeHint(inputCol="_dense", size=widest, handleInvalid="optimistic").transform(
        item_vecs.where(F.col("vector").isNotNull()).select("item_id", array_to_vector("vector").alias("_dense")))
    sparse = VectorAssembler(inputCols=["_dense"], outputCol="_sparse").transform(sized).drop("_dense")
    item_vec = F.coalesce("_sparse", array_to_vector(F.array_repeat(F.lit(0.0), widest)))
    prov = kind("province").select(F.col("value").alias("province"), F.col("idx").alias("_p"))
    city = kind("city").select(F.col("value").alias("city"), F.col("idx").alias("_c"))
    kept = [c for c in rows.columns if c not in ("score", "province", "city", "keywords")]
    rows = (rows.join(prov, "province", "left")
            .join(city, "city", "left")
            .join(sparse, "item_id", "left")
            .select(*kept, item_vec.alias("_item_vec"),
                    F.coalesce("score", F.lit(0.0)).alias("_score"),
                    F.coalesce("keywords", F.array().cast("array<string>")).alias("_kw"),
                    # unknown province or city maps to the dropped last slot: all zeros
                    F.coalesce("_p", F.lit(n_prov)).cast("double").alias("_p"),
                    F.coalesce("_c", F.lit(n_city)).cast("double").alias("_c")))
    rows = rows.select(*kept, "_item_vec", "_score", "_kw",
                       _nominal("_p", n_prov + 1), _nominal("_c", n_city + 1))
    stages = [
        VectorSizeHint(inputCol="_item_vec", size=widest, handleInvalid="optimistic"),
        OneHotEncoder(inputCols=["_p", "_c"], outputCols=["_p_vec", "_c_vec"], dropLast=True),
        CountVectorizerModel.from_vocabulary(keywords or [""], inputCol="_kw",
                                             outputCol="_kw_vec", binary=True),
        Interaction(inputCols=["_score", "_kw_vec"], outputCol="_kw_scored"),
        VectorAssembler(inputCols=["_item_vec", "_p_vec", "_c_vec", "_kw_scored"],
                        outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(rows).transform(rows).select(*kept, "features")


def ctr_feature_rows(actions: DataFrame, items: DataFrame, item_vecs: DataFrame,
                     profile: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(sn, item_id, label, features) per viewing action, with the viewer's profile for the
    item as it stands in ``profile``."""
    lengths = items.select(F.col("id").alias("item_id"), "length").where(F.col("length") > 0)
    acts = (actions.where(F.col("duration").isNotNull()).join(lengths, "item_id")
            .select("sn", "item_id", click_label(F.col("duration"), F.col("length")).alias("label")))
    prof = profile.select("sn", "item_id", "score", "province", "city", "keywords")
    return assemble_features(acts.join(prof, ["sn", "item_id"], "left"), item_vecs, dictionary)


def ranking_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cat, profile = profile_inputs(spark, data_dir, materialize=True)
    vecs = stored_item_vectors(cat)
    return ctr_feature_rows(read_table(spark, data_dir, "user_action"), cat.items, vecs, profile,
                            feature_dictionary(profile))


def ctr_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one click-model feature row per viewing action."""
    path = work_path(spark, "ctr_features")
    ranking_features(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def train_click_model(features: DataFrame):
    """Fit the click model.  Score with the saved and reloaded model: a freshly fitted
    model carries its training summary, which holds the session, and Spark cannot ship
    that to tasks once the session has registered observed metrics."""
    from pyspark.ml.classification import LogisticRegression
    return LogisticRegression(featuresCol="features", labelCol="label").fit(features)


def model_weights(spark: SparkSession, model) -> DataFrame:
    """(idx, weight): the intercept at 0, then the coefficients in feature order.  The
    model is driver-side by nature; its size is the feature count."""
    weights = [float(model.intercept)] + [float(w) for w in model.coefficients.toArray()]
    schema = T.StructType([T.StructField("idx", T.IntegerType()),
                           T.StructField("weight", T.DoubleType())])
    return spark.createDataFrame(list(enumerate(weights)), schema)


def train_ctr_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the click model and release it, with the tables its features come from, for the
    jobs that score; returns the weight table."""
    from kestrel.plans.releases import new_release, release_name
    cat, profile = profile_inputs(spark, data_dir, materialize=True)
    release = new_release(spark, release_name("clicks", data_dir))
    stored_item_vectors(cat).write.parquet(f"{release}/item_vectors")
    feature_dictionary(profile).write.parquet(f"{release}/dictionary")
    features = released_features(spark, release, read_table(spark, data_dir, "user_action"), cat.items, profile)
    model = train_click_model(features)
    model.write().save(f"{release}/model")
    model_weights(spark, model).write.parquet(f"{release}/weights")  # completes the release
    return spark.read.parquet(f"{release}/weights")


def released_features(spark: SparkSession, release: str, actions: DataFrame, items: DataFrame,
                      profile: DataFrame) -> DataFrame:
    """Feature rows per viewing action, laid out as the model of the release expects them."""
    path = work_path(spark, "ctr_features")
    ctr_feature_rows(actions, items, spark.read.parquet(f"{release}/item_vectors"), profile,
                     spark.read.parquet(f"{release}/dictionary")).write.parquet(path)
    return spark.read.parquet(path)


def click_release(spark: SparkSession, data_dir: str) -> str:
    """The folder of the latest released click model; the training job runs if there is none."""
    from kestrel.plans.releases import latest_release, release_name
    name = release_name("clicks", data_dir)
    release = latest_release(spark, name)
    if release is None:
        train_ctr_model(spark, data_dir)
        release = latest_release(spark, name)
    return release


def score_rows(model, features: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array
    return model.transform(features).select(
        "sn", "item_id", vector_to_array("probability")[1].alias("probability"))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every viewing action with the released click model; write and return the scores."""
    from pyspark.ml.classification import LogisticRegressionModel
    release = click_release(spark, data_dir)
    cat, profile = profile_inputs(spark, data_dir, materialize=True)
    features = released_features(spark, release, read_table(spark, data_dir, "user_action"), cat.items, profile)
    path = work_path(spark, "ctr_scores")
    score_rows(LogisticRegressionModel.load(f"{release}/model"), features).write.parquet(path)
    return spark.read.parquet(path)


def feature_slots(vector: Column) -> Column:
    """The filled slots of a feature vector, as a map from position to value."""
    entries = F.transform(vector, lambda x, i: F.struct(i.alias("slot"), x.alias("value")))
    return F.map_from_entries(F.filter(entries, lambda e: e["value"] != 0))


def publish_features(spark: SparkSession, data_dir: str, current: str | None = None, version: int = 1) -> DataFrame:
    """Publish one sparse vector per viewer-item key and one per item: the store at ``current``
    (None: an empty one) with the new vectors in place of the old ones under the same keys.
    Later publications have a larger ``version``.  Returns the new store."""
    from pyspark.ml.functions import vector_to_array
    from kestrel.sources.files import upsert_keyed
    cat, profile = profile_inputs(spark, data_dir, materialize=True)
    vecs = stored_item_vectors(cat)
    pairs = read_table(spark, data_dir, "user_action").select("sn", "item_id").distinct()
    watched = pairs.join(cat.items.where("length > 0").select(F.col("id").alias("item_id")), "item_id").join(
        profile.select("sn", "item_id", "score", "province", "city", "keywords"), ["sn", "item_id"], "left")
    features = assemble_features(watched, vecs, feature_dictionary(profile)).select(
        F.concat_ws(":", "sn", F.col("item_id").cast("string")).alias("key"), F.lit("viewer_item").alias("kind"),
        vector_to_array("features").alias("vector"))
    per_item = vecs.select(F.col("item_id").cast("string").alias("key"), F.lit("item").alias("kind"), "vector")
    published = features.unionByName(per_item).select(
        "kind", "key", F.size("vector").alias("width"), F.to_json(feature_slots(F.col("vector"))).alias("slots"),
        F.lit(version).alias("version"))
    return upsert_keyed(spark, current, published, ["kind", "key"], "version", work_path(spark, "feature_store"))
