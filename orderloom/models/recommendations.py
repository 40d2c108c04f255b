"""Product recommendations based on each customer's preferred product categories.

There is no product catalogue, so categories are inferred: a product's category is the word in its
description with the highest repeat-purchase affinity. A customer's score for a product is then

    product buyers * (products purchased in its category / buyers in that category + a small prior)

Within a category, products therefore rank by buyer count for every customer. The best
recommendations are at the top of a few category rankings and are found exactly, without a
customer-product cross join and without generating product pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.scan import group_total, running_total, scan_groups
from orderloom.operators.skew import HotKeys, join_skewed
from orderloom.storage.scratch import materialize

# The catch-all category that contains every product. It cannot collide with a word.
_ALL_PRODUCTS = "*"

# Maximum ranks that a task looks up at a time, even for a customer who bought nearly everything.
PLACES_PER_ROW = 1000


def recommend_products(
    lines: DataFrame, top_k: int = 10, prior: float = 10.0
) -> DataFrame:
    """Return each customer's ``top_k`` best unpurchased products, or all of them if fewer remain.

    ``prior`` is a pseudocount of average-preference purchases added to every customer.
    """
    purchases = materialize(
        lines.dropna(subset="customer_id")
        .groupBy("customer_id", "stock_code")
        .agg(F.min("product_description").alias("description")),
        "owned",
    )
    num_purchases = max(purchases.count(), 1)
    hot_products = HotKeys.of(purchases, ["stock_code"])
    words = materialize(_extract_product_words(purchases), "words")
    affinities = _compute_word_affinities(purchases, words, num_purchases, hot_products)
    rankings = materialize(_rank_products_by_category(words, affinities), "shelves")

    preference = F.when(
        F.col("shelf") != _ALL_PRODUCTS, F.count("*") / F.max("shelf_buyers")
    ).otherwise(0.0)
    preferences = (
        join_skewed(purchases, rankings, ["stock_code"], hot=hot_products)
        .groupBy("customer_id", "shelf")
        .agg(
            F.count("*").alias("owns"),
            (preference + prior / num_purchases).alias("taste"),
        )
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "stock_code"
    )
    return (
        join_skewed(
            _get_candidate_ranks(preferences, top_k), rankings, ["shelf", "place"]
        )
        .groupBy("customer_id", "stock_code")
        .agg(F.max(F.col("taste") * F.col("buyers")).alias("score"))
        .join(purchases, ["customer_id", "stock_code"], "anti")
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .filter(F.col("suggestion_rank") <= top_k)
        .select("customer_id", "suggestion_rank", "stock_code")
    )


def _extract_product_words(purchases: DataFrame) -> DataFrame:
    """Return each ``word`` of a product's most common description, with its ``buyers`` count."""
    top_description = F.max(F.struct("count", "description"))["description"]
    tokens = F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return (
        purchases.groupBy("stock_code", "description")
        .count()
        .groupBy("stock_code")
        .agg(F.sum("count").alias("buyers"), top_description.alias("description"))
        .select(
            "stock_code",
            "buyers",
            F.explode_outer(F.array_distinct(tokens)).alias("word"),
        )
        .fillna("")
    )


def _compute_word_affinities(
    purchases: DataFrame,
    words: DataFrame,
    num_purchases: int,
    hot_products: HotKeys,
    smoothing: int = 20,
) -> DataFrame:
    """Compute each word's affinity (``pull``): how often a customer's other products share it.

    The word's base rate across all purchases is subtracted, and ``smoothing`` shrinks the
    affinity of words with few purchases.
    """
    other_counts = purchases.groupBy("customer_id").agg(
        (F.count("*") - 1).alias("others")
    )
    purchase_words = join_skewed(purchases, words, ["stock_code"], hot=hot_products)
    word_counts = purchase_words.groupBy("customer_id", "word").count()
    count = F.col("count")
    trials = F.sum(F.when(F.col("others") > 0, count))
    repeats = F.sum(F.try_divide((count - 1.0) * count, "others"))
    affinity = F.zeroifnull(
        (repeats - trials * (F.sum(count) / num_purchases)) / (trials + smoothing)
    )
    return (
        join_skewed(
            word_counts,
            other_counts,
            ["customer_id"],
            hot=HotKeys.of(purchases, ["customer_id"]),
        )
        .groupBy("word")
        .agg(F.round(affinity, 9).alias("pull"))
    )


def _rank_products_by_category(words: DataFrame, affinities: DataFrame) -> DataFrame:
    """Return each product's rank (``place``) by buyer count, within its category and overall."""
    categorized = (
        join_skewed(words, affinities, ["word"])
        .groupBy("stock_code", "buyers")
        .agg(F.max(F.struct("pull", "word"))["word"].alias("kind"))
        .select(
            "stock_code",
            "buyers",
            F.explode(F.array("kind", F.lit(_ALL_PRODUCTS))).alias("shelf"),
        )
    )
    categorized = materialize(categorized, "kinds").selectExpr(
        "*", "-buyers AS obscurity", "1 AS one"
    )
    aggregates = {"place": running_total("one"), "shelf_buyers": group_total("buyers")}
    return scan_groups(
        categorized, ["shelf"], ["obscurity", "stock_code"], aggregates
    ).drop("obscurity", "one")


def _get_candidate_ranks(preferences: DataFrame, top_k: int) -> DataFrame:
    """Generate enough top ranks per customer and category for ``top_k`` unpurchased products."""
    max_rank = F.col("owns") + top_k
    chunk_starts = F.explode(F.sequence(F.lit(1), max_rank, F.lit(PLACES_PER_ROW)))
    chunks = preferences.withColumn("start", chunk_starts).repartition(
        "customer_id", "shelf", "start"
    )
    ranks = F.explode(
        F.sequence("start", F.least(F.col("start") + PLACES_PER_ROW - 1, max_rank))
    )
    return (
        materialize(chunks, "tastes").withColumn("place", ranks).drop("owns", "start")
    )
