"""Infer product categories from the head nouns of product descriptions.

A product name ends with its head noun: a ``RED CERAMIC MUG`` is a mug. Clustering on equally weighted words would
group it with red or ceramic products instead. The model therefore estimates from the full catalogue how likely
each word is to end a name, and selects the most probable head noun in each description.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    product,
    regexp_extract_all,
    size,
    split,
)

from tillhouse.functions.lines import is_valid_description
from tillhouse.functions.text import lower_case
from tillhouse.operators.frames import top_per_group
from tillhouse.operators.joins import lookup_join
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import stage

# Packaging and marketing terms that don't identify the product type.
STOP_WORDS = (
    "assorted",
    "boxed",
    "design",
    "large",
    "medium",
    "new",
    "pack",
    "range",
    "set",
    "size",
    "small",
)


def categorize_products(
    products: DataFrame, min_products: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add each product's ``category`` and the ``confidence`` (0 to 1) that this word is its head noun.

    A word must end at least ``min_products`` descriptions to qualify as a category. Both columns are null for
    products with no qualifying word.
    """
    keywords = stage(
        _extract_keywords(
            products.filter(is_valid_description(col("description"), rules))
        )
    )
    end_count = count_if("is_last")
    # Add 1 to the denominator to keep every probability below 1.
    word_stats = keywords.groupBy("word").agg(
        end_count.alias("endings"), (end_count / (count("*") + 1)).alias("chance")
    )
    preceding_window = (
        Window.partitionBy("producto_key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    survival_probability = coalesce(
        product(1 - col("chance")).over(preceding_window), lit(1.0)
    )
    candidates = lookup_join(
        keywords, word_stats.filter(col("endings") >= min_products), ["word"], "inner"
    ).select(
        "producto_key",
        col("word").alias("category"),
        (col("chance") * survival_probability).alias("confidence"),
    )
    top_categories = top_per_group(
        candidates, ["producto_key"], [desc("confidence"), "category"], 1
    ).drop("place")
    return products.join(top_categories, "producto_key", "left")


def _extract_keywords(products: DataFrame) -> DataFrame:
    """Return one row per product and distinct non-stop word of three or more letters, in first-occurrence order."""
    stop_words = split(
        lit(" ".join([*StopWordsRemover.loadDefaultStopWords("english"), *STOP_WORDS])),
        " ",
    )
    words = array_except(
        regexp_extract_all(lower_case("description"), lit(r"\p{L}{3,}"), 0), stop_words
    )
    return (
        products.withColumn("words", words)
        .select(
            "producto_key",
            size("words").alias("size"),
            posexplode("words").alias("position", "word"),
        )
        .withColumn("is_last", col("position") == col("size") - 1)
    )
