"""Complaint topic extraction from low-score reviews.

Reviews are too short for topic models that infer a mixture per document. Topics are instead found by community
detection on a co-occurrence graph of complaint words, which also determines the number of topics. The vocabulary,
edges and topics all stay in DataFrames, so no minimum word frequency is needed.
"""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.functions.exact import percent
from ordermill.models import facts
from ordermill.models.staging import stg_order_items, stg_order_reviews
from ordermill.operators.communities import detect_communities
from ordermill.operators.keys import (
    null_safe_join,
    lookup,
    filter_to_referenced_keys,
    union_all,
)
from ordermill.operators.windows import top_per_group
from ordermill.sources.scratch import materialize, materialize_with_metrics
from ordermill.sources.tables import Source

# A complaint word must be more than this many times as frequent in low-score reviews as in other reviews.
COMPLAINT_LIFT = 1.5
# Number of top words used to describe a topic.
LABEL_WORDS = 12
UNASSIGNED = "(unassigned)"

_WORD = r"[\p{L}\p{M}]{3,}+"
_SCOPE_COLUMNS = ("scope", "scope_value")


def review_complaint_topics(
    spark: SparkSession,
    source: Source,
    languages: Sequence[str] = ("english", "portuguese"),
) -> DataFrame:
    """Extract topics from reviews scoring 1 or 2 and aggregate their weights overall, per category and per seller.

    Each ``topic`` is named after its most frequent word. A review's weight is split across topics in proportion to
    its complaint words; a review with text but no complaint words is ``(unassigned)``. Reviews are deduplicated and
    count once per category and seller in their order. ``review_count`` is the number of reviews that mention a topic,
    ``review_weight`` is the sum of their shares, and ``share_pct`` sums to 100 per ``scope`` and ``scope_value``.
    """
    text = lower(concat_ws(" ", "review_comment_title", "review_comment_message"))
    words = array_distinct(regexp_extract_all("text", lit(_WORD), 0))
    reviews, metrics = materialize_with_metrics(
        stg_order_reviews(spark, source)
        .filter(col("review_score").between(1, 5) & text.rlike(r"\S"))
        .select(
            "review_id",
            "order_id",
            (col("review_score") <= facts.LOW_SCORE).alias("poor"),
            text.alias("text"),
        )
        .distinct()
        .select(
            monotonically_increasing_id().alias("review_no"),
            "order_id",
            "poor",
            words.alias("words"),
        ),
        poor=count_if("poor"),
        others=count_if(~col("poor")),
    )
    vocabulary = materialize(
        _build_complaint_vocabulary(
            reviews, metrics["poor"], metrics["others"], languages
        )
    )
    complaints = materialize(_filter_to_vocabulary(vocabulary, reviews.filter("poor")))
    order_weights = materialize(
        _topic_weights(complaints, _build_topic_lexicon(complaints, vocabulary))
    )

    scoped_weights = lookup(
        _get_order_scopes(order_weights, source), order_weights, "order_id", "inner"
    )
    weights = materialize(
        union_all([scoped_weights, order_weights.withColumn("scope", lit("overall"))])
        .groupBy(*_SCOPE_COLUMNS, "topic", "topic_words")
        .agg(
            F.sum("reviews").alias("review_count"),
            F.sum("weight").alias("review_weight"),
        )
    )
    scope_totals = weights.groupBy(*_SCOPE_COLUMNS).agg(
        F.sum("review_weight").alias("whole")
    )
    share = percent("review_weight", "whole").alias("share_pct")
    return null_safe_join(weights, scope_totals, _SCOPE_COLUMNS, "inner").select(
        *weights.columns, share
    )


def _get_order_scopes(orders: DataFrame, source: Source) -> DataFrame:
    """Return each order's distinct categories and sellers, unpivoted to ``scope`` and ``scope_value``."""
    spark = orders.sparkSession
    items = filter_to_referenced_keys(
        orders, stg_order_items(spark, source), "order_id"
    )
    enriched_items = facts.with_category(
        lookup(items, facts.products(spark, source), "product_id"), source
    )
    item_scopes = enriched_items.withColumnRenamed("seller_id", "seller")
    return (
        item_scopes.unpivot("order_id", ["category", "seller"], "scope", "scope_value")
        .dropna()
        .distinct()
    )


def _build_complaint_vocabulary(
    reviews: DataFrame, num_low: int, num_other: int, languages: Sequence[str]
) -> DataFrame:
    """Return each ``word`` overrepresented in low-score reviews, with its number of ``mentions`` in those reviews."""
    stop_words = " ".join(
        word
        for language in languages
        for word in StopWordsRemover.loadDefaultStopWords(language)
    )
    return (
        reviews.select("poor", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if("poor").alias("mentions"), count_if(~col("poor")).alias("others"))
        .filter(
            col("mentions") / max(num_low, 1)
            > COMPLAINT_LIFT * col("others") / max(num_other, 1)
        )
        .filter(~array_contains(split(lit(stop_words), " "), col("word")))
        .drop("others")
    )


def _filter_to_vocabulary(vocabulary: DataFrame, reviews: DataFrame) -> DataFrame:
    """Remove out-of-vocabulary ``words`` from each review, keeping reviews that end up empty."""
    tokens = lookup(
        reviews.select("review_no", "order_id", explode_outer("words").alias("word")),
        vocabulary,
        "word",
    )
    vocab_words = collect_list(when(isnotnull("mentions"), col("word")))
    return tokens.groupBy("review_no", "order_id").agg(
        sort_array(vocab_words).alias("words")
    )


def _build_topic_lexicon(complaints: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Map each vocabulary word to its ``topic`` and ``topic_words``.

    Each review's words are sorted by a hash salted with ``order_id``, and adjacent words form edges. Every pair
    is equally likely to be linked, and the edge count grows only linearly with review length.
    """
    hashed_words = transform(
        "words", lambda word: struct(xxhash64("order_id", word), word.alias("word"))
    )
    chains = complaints.select(sort_array(hashed_words)["word"].alias("chain"))
    adjacent_pairs = arrays_zip("chain", F.slice("chain", 2, size("chain")))
    communities = detect_communities(
        chains.select(inline(adjacent_pairs).alias("one", "other")), "one", "other"
    )

    members = vocabulary.join(
        communities.withColumnRenamed("node", "word"), "word", "left"
    )
    members = members.withColumn("community", coalesce("community", "word"))
    top_words = top_per_group(
        members, ["community"], [desc("mentions"), "word"], LABEL_WORDS, "place"
    )
    label = sort_array(collect_list(struct("place", "word")))["word"]
    labels = top_words.groupBy("community").agg(
        label[0].alias("topic"), array_join(label, " ").alias("topic_words")
    )
    return lookup(members, labels, "community").select("word", "topic", "topic_words")


def _topic_weights(complaints: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count the reviews that mention each topic and sum their shares, per order and topic."""
    share = (1 / greatest(size("words"), lit(1))).alias("share")
    mentions = complaints.select(
        "order_id", "review_no", share, explode_outer("words").alias("word")
    )
    return (
        lookup(mentions, lexicon, "word")
        .fillna({"topic": UNASSIGNED, "topic_words": ""})
        .groupBy("order_id", "topic", "topic_words")
        .agg(
            count_distinct("review_no").alias("reviews"), F.sum("share").alias("weight")
        )
    )
