"""Cluster negative reviews into topics and attribute each topic to the delivery or the product."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from tallyhouse.functions.stats import safe_divide
from tallyhouse.learning.training import training_set
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import total_over_labels
from tallyhouse.plans import facts
from tallyhouse.sources.scratch import checkpoint

LOW_SCORES = (1, 2)

# Sentence delimiters: punctuation, line breaks and symbols such as emoji.
_SENTENCE_END = r"[.!?;…\r\n\p{So}]+"
_WORD = r"\p{L}[\p{L}\p{M}']*"

_NUM_HASH_FEATURES = 2**14
_SENTENCES_PER_TASK = 100_000

# A topic is assigned a theme only if its late share differs from the overall share by more than both thresholds:
# a number of standard errors and an absolute difference.
_MIN_Z = 2.0
_MIN_GAP = 0.1


def extract_complaint_sentences(
    reviews: DataFrame, orders: DataFrame, language: str = "english"
) -> DataFrame:
    """Split low-scoring reviews into sentences and aggregate review and lateness metrics per set of ``terms``.

    The ``reviews`` column is a weighted count: each sentence of a three-sentence review has weight 1/3, so every review
    counts once regardless of length. An order is ``late`` unless it was delivered by its estimated date. ``language``
    selects Spark's stop word list.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords(language)
    complaints = (
        reviews.filter(
            col("review_score").isin(*LOW_SCORES)
            & col("review_comment_message").isNotNull()
        )
        .select("review_id", "order_id", "review_score", "review_comment_message")
        .distinct()
    )
    late_flags = orders.select("order_id", (1 - facts.on_time_flag()).alias("was_late"))

    def tokenize(sentence: Column) -> Column:
        words = regexp_extract_all(lower(sentence), lit(_WORD), 0)
        terms = sort_array(
            array_distinct(F.filter(words, lambda word: ~word.isin(stop_words)))
        )
        return struct(trim(sentence).alias("text"), terms.alias("terms"))

    sentences = transform(split("review_comment_message", _SENTENCE_END), tokenize)
    weight = col("part")
    return (
        lookup_join(complaints, late_flags, "order_id")
        .withColumn(
            "sentences",
            F.filter(sentences, lambda sentence: size(sentence["terms"]) > 0),
        )
        .withColumn(
            "part", safe_divide(lit(1), size("sentences")).cast("decimal(13, 12)")
        )
        .select("*", inline_outer("sentences"))
        .filter(col("terms").isNotNull())
        .groupBy("terms")
        .agg(
            count("*").alias("mentions"),
            F.max("text").alias("text"),
            F.sum(weight).alias("reviews"),
            F.sum(weight * col("review_score").cast("int")).alias("points"),
            F.sum(when(col("was_late").isNotNull(), weight)).alias("with_order"),
            F.sum(when(col("was_late") == 1, weight)).alias("late"),
        )
    )


def cluster_sentences(
    sentences: DataFrame, num_topics: int = 12, seed: int = 7
) -> DataFrame:
    """Assign each sentence a ``cluster`` using k-means with cosine distance on its hashed terms."""
    with training_set(sentences, "terms", _SENTENCES_PER_TASK) as (training, row_count):
        if row_count < 2:
            return checkpoint(training.withColumn("cluster", lit(0)))
        vectors = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ).transform(training)
        kmeans = KMeans(
            k=num_topics,
            seed=seed,
            distanceMeasure="cosine",
            weightCol="reviews",
            predictionCol="cluster",
        )
        return checkpoint(
            kmeans.fit(vectors).transform(vectors).select(*sentences.columns, "cluster")
        )


def summarise_topics(clustered: DataFrame, num_top_terms: int = 5) -> DataFrame:
    """Return one row per topic, largest first, with its top terms, example sentence, complaint share and ``theme``.

    The theme is derived from the share of late or undelivered orders, not from keywords. It is ``delivery`` if that
    share is significantly above the overall share, ``product`` if significantly below, and ``unclear`` otherwise.
    """
    term_rank_window = Window.partitionBy("cluster").orderBy(desc("reviews"), "term")
    top_terms = (
        clustered.select("cluster", "reviews", explode("terms").alias("term"))
        .groupBy("cluster", "term")
        .agg(F.sum("reviews").alias("reviews"))
        .withColumn("place", row_number().over(term_rank_window))
        .filter(col("place") <= num_top_terms)
        .groupBy("cluster")
        .agg(
            array_join(
                sort_array(collect_list(struct("place", "term")))["term"], ", "
            ).alias("top_terms")
        )
    )
    totals = clustered.groupBy("cluster").agg(
        F.max(struct("reviews", "text"))["text"].alias("example"),
        *(
            zeroifnull(F.sum(name)).alias(name)
            for name in ("mentions", "reviews", "points", "with_order", "late")
        ),
    )
    late_share = safe_divide("late", "with_order")
    baseline = safe_divide(total_over_labels("late"), total_over_labels("with_order"))
    margin = greatest(
        _MIN_Z * sqrt(safe_divide(baseline * (1 - baseline), "with_order")),
        lit(_MIN_GAP),
    )
    theme = when(late_share > baseline + margin, "delivery").when(
        late_share < baseline - margin, "product"
    )
    return totals.join(top_terms, "cluster").select(
        row_number()
        .over(Window.orderBy(desc("reviews"), "example"))
        .cast("bigint")
        .alias("topic_id"),
        theme.otherwise("unclear").alias("theme"),
        "top_terms",
        "example",
        "mentions",
        safe_divide("reviews", total_over_labels("reviews")).alias("complaint_share"),
        safe_divide("points", "reviews").alias("mean_review_score"),
        late_share.alias("late_share"),
    )
