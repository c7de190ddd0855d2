"""Text jobs over post bodies: near copies, language filling and topic clusters.

All three run on Spark: MinHash LSH as joins and aggregates, and the
language model and topic clusters as Spark ML pipelines trained on the
executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, Normalizer, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.operators import pages as pg
from tideline.operators.similarity import near_duplicate_pairs
from tideline.session import checkpoint_root, use_utc
from tideline.sources import tables

# Hashed feature space of the text models.
TEXT_FEATURES = 1 << 18


def _latest_posts(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    use_utc(spark)
    d = pg.deliveries(tables.timeline_pages(spark, root))
    return pg.latest_per(d, ["id"], columns)


def near_duplicate_posts(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct posts whose bodies have word-shingle Jaccard similarity >= threshold."""
    posts = _latest_posts(spark, root, ["body", "id_num"])
    return near_duplicate_pairs(posts, threshold)


def char_ngrams(body: Column, n: int = 3) -> Column:
    """Character n-grams of a lower-cased body with handles, links and tags removed."""
    clean = F.lower(body)
    clean = F.regexp_replace(clean, r"https?://\S+|[@#][\p{L}\p{Nd}_]+", " ")
    clean = F.concat(F.lit(" "), F.regexp_replace(clean, r"\s+", " "), F.lit(" "))
    # The look-ahead finds overlapping n-grams in one pass over the text.
    return F.regexp_extract_all(clean, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1))


def language_training_set(posts: DataFrame) -> DataFrame:
    """Posts with a known language; 'und' (undetermined) is not a label."""
    return posts.where(F.col("lang").isNotNull() & (F.col("lang") != "und"))


class LanguageModel:
    """Character trigrams, hashed counts and multinomial naive Bayes over language labels."""

    def __init__(self, indexer, model):
        self.indexer = indexer
        self.model = model

    @classmethod
    def fit(cls, posts: DataFrame) -> "LanguageModel":
        """Fit on posts with columns ``grams`` and ``lang``."""
        train = language_training_set(posts)
        indexer = StringIndexer(inputCol="lang", outputCol="label").fit(train)
        pipeline = Pipeline(
            stages=[
                HashingTF(inputCol="grams", outputCol="features", numFeatures=TEXT_FEATURES),
                NaiveBayes(modelType="multinomial", smoothing=0.5),
            ]
        )
        return cls(indexer, pipeline.fit(indexer.transform(train)))

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add ``lang_pred`` to posts with a ``grams`` column."""
        out = self.model.transform(posts)
        return IndexToString(
            inputCol="prediction", outputCol="lang_pred", labels=self.indexer.labels
        ).transform(out)


def lang_fill_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of posts whose latest version has none, from their text."""
    posts = _latest_posts(spark, root, ["body", "lang"]).withColumn(
        "grams", char_ngrams(F.col("body"))
    )
    checkpoint_root(spark)
    posts = posts.checkpoint(eager=True)
    model = LanguageModel.fit(posts)
    missing = posts.where(F.col("lang").isNull())
    return model.predict(missing).select("id", "lang_pred")


def word_tokens(body: Column) -> Column:
    """Lower-cased words of at least three letters, without handles, links and tags."""
    clean = F.regexp_replace(F.lower(body), r"https?://\S+|[@#][\p{L}\p{Nd}_]+", " ")
    return F.filter(
        F.regexp_extract_all(clean, F.lit(r"(\p{L}{3,})"), 1), lambda w: F.length(w) >= 3
    )


def post_topic_clusters(
    spark: SparkSession, root: str, k: int = 8, seed: int = 7
) -> DataFrame:
    """Group posts into ``k`` topics: TF-IDF of body words clustered with k-means.

    Vectors have length one, so long posts don't form topics of their own.

    Returns (id, topic, terms) where ``terms`` are the five words most often
    used by the posts of the topic, to label it when browsing.
    """
    posts = _latest_posts(spark, root, ["body"]).withColumn("words", word_tokens(F.col("body")))
    checkpoint_root(spark)
    posts = posts.checkpoint(eager=True)
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="tf", numFeatures=TEXT_FEATURES),
            IDF(inputCol="tf", outputCol="weighted", minDocFreq=2),
            Normalizer(inputCol="weighted", outputCol="features"),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="topic"),
        ]
    )
    clustered = pipeline.fit(posts).transform(posts).select(
        "id", F.col("topic").cast("int").alias("topic"), "words"
    )
    word_counts = (
        clustered.select("topic", F.explode(F.array_distinct("words")).alias("w"))
        .groupBy("topic", "w")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = (
        word_counts.withColumn(
            "r", F.row_number().over(Window.partitionBy("topic").orderBy(F.col("n").desc(), "w"))
        )
        .where(F.col("r") <= 5)
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("r", "w"))).alias("_t"))
        .select("topic", F.transform("_t", lambda t: t["w"]).alias("terms"))
    )
    # one row per topic: k rows at most
    return clustered.join(F.broadcast(top), "topic").select("id", "topic", "terms")
