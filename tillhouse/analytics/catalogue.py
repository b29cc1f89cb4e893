"""Product catalogue cleanup: find misspelled descriptions and products sold under multiple stock codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from tillhouse.functions.lines import is_valid_description
from tillhouse.functions.text import normalize_description
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.edit_distance import find_similar_pairs
from tillhouse.operators.joins import lookup_join
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import stage
from tillhouse.warehouse import cleaning


def near_duplicate_descriptions(lines: DataFrame) -> DataFrame:
    """Return all pairs of normalized descriptions with an edit distance of 1 or 2, and the line count of each."""
    raw_counts = lines.filter(isnotnull("description")).groupBy("description").count()
    normalized_counts = raw_counts.groupBy(normalize_description().alias("text")).agg(
        F.sum("count").alias("lines")
    )
    return find_similar_pairs(normalized_counts.filter(col("text") != "")).select(
        col("text_a").alias("description_a"),
        col("text_b").alias("description_b"),
        "distance",
        "lines_a",
        "lines_b",
    )


def recoded_product_groups(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Group stock codes into connected components by shared description. Each group's ID is its minimum code."""
    raw_pairs = (
        cleaning.filter_positive(lines, ["unit_price"])
        .select("stock_code", "description")
        .distinct()
    )
    normalized_pairs = stage(
        cleaning.product_lines(stage(raw_pairs), rules)
        .withColumn("description", normalize_description(rules=rules))
        .distinct()
    )
    # Linking each code to its description's minimum code connects them all with only one edge per code.
    valid_pairs = normalized_pairs.filter(
        is_valid_description(col("description"), rules)
    )
    min_codes = valid_pairs.groupBy("description").agg(
        F.min("stock_code").alias("lowest_code")
    )
    components = find_connected_components(
        lookup_join(valid_pairs, min_codes, ["description"]).select(
            "stock_code", "lowest_code"
        )
    )
    groups = (
        normalized_pairs.select("stock_code")
        .distinct()
        .join(components.withColumnRenamed("node", "stock_code"), "stock_code", "left")
        .select("stock_code", coalesce("root", "stock_code").alias("group_code"))
    )
    return lookup_join(
        groups,
        groups.groupBy("group_code").agg(count("*").alias("group_size")),
        ["group_code"],
    )
