"""Deduplicate, validate and normalize raw invoice lines into sales lines for the warehouse.

Each line has a ``src_order``, its unique position in the source. It determines which duplicate is kept, and
later which description, country and key each dimension member gets.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.errors import DataQualityError
from tillhouse.functions import text
from tillhouse.functions.calendar import parse_invoice_date
from tillhouse.functions.lines import (
    first_matching_condition,
    is_internal_code,
    is_positive,
    is_return,
    sale_rejection_conditions,
)
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.frames import quoted
from tillhouse.operators.joins import lookup_join
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import short_lived_stages, stage
from tillhouse.sources import files
from tillhouse.warehouse.outliers import compute_sequential_fences

Transform = Callable[[DataFrame], DataFrame]

# Export headers that differ from the standard column names, once lower-cased.
HEADER_NAMES = {
    "invoice": "invoice_id",
    "stockcode": "stock_code",
    "invoicedate": "invoice_date",
    "price": "unit_price",
}

# Rejection reasons, in the order the rules are applied.
REASONS = (
    "duplicate",
    "return",
    "no_customer",
    "not_positive",
    "quantity_outlier",
    "price_outlier",
    "bad_date",
    "internal_code",
)

TEXT_FIELDS = ("invoice_id", "stock_code", "description", "customer_id", "country")

# Ingestion metadata (source position and arrival time), which may differ between duplicates.
_ARRIVAL_COLUMNS = ("src_order", "received_at")
_SCREENING_COLUMNS = ("copies", "invoice_time", "reason")

# Approximate per-task limits on input size on disk and on hash table memory.
_BYTES_PER_PART = 8 << 20
_MEMORY_PER_PART = 64 << 20
# Hash table overhead in bytes per line and per field, excluding the text itself.
_LINE_OVERHEAD, _FIELD_OVERHEAD = 64, 16
# Up to this many partitions, the entire input fits in a single task's memory.
_FEW_PARTS = 8
# A line that appears this often at this sampling fraction has tens of thousands of duplicates.
_SAMPLE_SHARE, _SAMPLED_COPIES = 0.001, 20


def standard_name(header: str) -> str:
    """Strip and lower-case a header, and replace its spaces with underscores."""
    return header.strip().lower().replace(" ", "_")


def standardize_columns(df: DataFrame) -> DataFrame:
    """Rename every column using ``standard_name``."""
    return df.toDF(*map(standard_name, df.columns))


def rename_columns(
    df: DataFrame, mapping: Mapping[str, str] = HEADER_NAMES
) -> DataFrame:
    """Rename columns according to ``mapping``, ignoring any that are missing from ``df``."""
    return df.withColumnsRenamed(dict(mapping))


def drop_exact_duplicates(lines: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Deduplicate lines, keeping the earliest arrival metadata and computing any ``extra_aggregates``.

    Null equals null and NaN equals NaN; case and whitespace matter. Heavily duplicated lines are aggregated map-side
    to avoid skew. For a large input, the remaining lines are first repartitioned based on estimated memory use,
    since aggregating them map-side would make each task hold its entire input in memory.
    """
    fields = [quoted(name) for name in _get_data_columns(lines)]
    aggregates = [
        *(
            F.min(name).alias(name)
            for name in lines.columns
            if name in _ARRIVAL_COLUMNS
        ),
        *extra_aggregates,
    ]

    def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
        if not aggregates:
            return df.distinct().drop(*keys)
        # When nearly all keys are distinct, grouping by one struct is about 25% faster than grouping by its fields.
        deduplicated = (
            df.groupBy(struct(*fields).alias("_line"), *keys)
            .agg(*aggregates)
            .drop(*keys)
        )
        flattened = deduplicated.select("_line.*", *deduplicated.columns[1:])
        return flattened.select(
            *map(quoted, dict.fromkeys([*lines.columns, *flattened.columns]))
        )

    row_hash = xxhash64(*fields)
    num_partitions, skewed_hashes = _plan_dedup_partitions(lines, row_hash)
    if num_partitions == 1:
        return deduplicate(lines)
    is_skewed = row_hash.isin(skewed_hashes) if skewed_hashes else lit(False)
    non_skewed = lines.filter(~is_skewed).withColumn(
        "_part", pmod(row_hash, lit(num_partitions)).cast("int")
    )
    return deduplicate(
        non_skewed.repartitionById(num_partitions, "_part"), "_part"
    ).union(deduplicate(lines.filter(is_skewed)))


def exclude_returns(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop return lines. A line without an invoice id is not a return."""
    return lines.filter(~is_return(rules))


def drop_missing_customers(lines: DataFrame) -> DataFrame:
    """Drop lines with a null customer id. Blank ids are kept."""
    return lines.filter(isnotnull("customer_id"))


def filter_positive(
    lines: DataFrame, columns: Sequence[str] = ("quantity", "unit_price")
) -> DataFrame:
    """Drop lines where any of ``columns`` is null, NaN, zero or negative."""
    return lines.filter(is_positive(*columns))


def filter_valid_invoice_times(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the parsed ``invoice_time``, and drop lines where it is null."""
    return lines.withColumn("invoice_time", parse_invoice_date(rules=rules)).filter(
        isnotnull("invoice_time")
    )


def exclude_internal_codes(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop lines whose normalized stock code isn't a product. Lines with a null code are kept."""
    return lines.filter(~is_internal_code(col("stock_code"), rules))


def filter_valid_sales(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep non-return lines that have a customer, a positive quantity and a positive price."""
    return filter_positive(drop_missing_customers(exclude_returns(lines, rules)))


def product_lines(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalize the stock code, and drop lines with a null or internal code."""
    normalized = lines.filter(isnotnull("stock_code")).withColumn(
        "stock_code", text.normalize_stock_code()
    )
    return exclude_internal_codes(normalized, rules)


def normalize_text(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, only: Column | None = None
) -> DataFrame:
    """Normalize the stock code, description, customer id and country columns, where present.

    If ``only`` is given, lines that don't satisfy that condition are left unchanged.
    """
    normalized_columns = _build_normalized_columns(lines, rules)
    if only is not None:
        normalized_columns = {
            name: when(only, expr).otherwise(col(name))
            for name, expr in normalized_columns.items()
        }
    return lines.withColumns(normalized_columns)


def normalize(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalize text columns and drop internal codes. Duplicates created by normalization are kept."""
    return exclude_internal_codes(normalize_text(lines, rules), rules)


def validate_lines(
    raw: DataFrame,
    rules: Rules = DEFAULT_RULES,
    transform: Transform = lambda lines: lines,
) -> DataFrame:
    """Deduplicate and validate raw lines, using one shuffle and two single-column scans.

    Adds ``copies``, the line's occurrence count in the input; ``invoice_time``, the parsed date; and ``reason``,
    the first rule that rejects it, or null. Lines with a bad date or an internal code still count towards
    the quartiles, because those rules are applied later.

    The lines are materialized once. ``transform`` may modify or drop their text columns just before that.
    """
    deduplicated = stage(transform(apply_row_rules(raw, rules)))
    quantity_fence, price_fence = compute_sequential_fences(
        deduplicated.filter(isnull("reason")), rules=rules
    )
    return apply_outlier_rules(
        deduplicated, quantity_fence.is_exceeded(), price_fence.is_exceeded()
    )


def apply_row_rules(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate lines and apply the row-level rules, as the first step of ``validate_lines``.

    If the input already has ``invoice_time``, the value from each line's first occurrence is used.
    """
    occurrence_count = count("*").alias("copies")
    if "invoice_time" in raw.columns:
        deduplicated = drop_exact_duplicates(
            raw,
            occurrence_count,
            min_by("invoice_time", "src_order").alias("invoice_time"),
        )
    else:
        deduplicated = drop_exact_duplicates(raw, occurrence_count).withColumn(
            "invoice_time", parse_invoice_date(rules=rules)
        )
    is_internal = is_internal_code(text.normalize_stock_code(), rules)
    return deduplicated.withColumns(
        {
            "reason": first_matching_condition(sale_rejection_conditions(rules)),
            "_is_internal": is_internal,
        }
    )


def apply_outlier_rules(
    lines: DataFrame, quantity_outlier: Column, price_outlier: Column
) -> DataFrame:
    """Apply the outlier, date and internal code rules, as the second step of ``validate_lines``."""
    rejection_conditions = {
        "quantity_outlier": quantity_outlier,
        "price_outlier": price_outlier,
        "bad_date": isnull("invoice_time"),
        "internal_code": col("_is_internal"),
    }
    return lines.withColumn(
        "reason", coalesce("reason", first_matching_condition(rejection_conditions))
    ).drop("_is_internal")


def get_validation_results(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return validated lines without their text columns, which aren't needed for counts and totals."""
    return validate_lines(
        raw, rules, lambda lines: lines.drop("invoice_date", *TEXT_FIELDS)
    )


def validate_for_load(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate and normalize lines. Those without a valid date keep their raw text for quarantine."""

    def normalize_if_valid_date(lines: DataFrame) -> DataFrame:
        has_valid_date = isnotnull("invoice_time")
        normalized = normalize_text(lines, rules, only=has_valid_date)
        return normalized.withColumn(
            "invoice_date", when(~has_valid_date, col("invoice_date"))
        )

    return validate_lines(raw, rules, normalize_if_valid_date)


def get_cleaned_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that pass cleaning, with ``invoice_date`` parsed. Lines with internal codes are included."""
    return _with_parsed_date(
        validated.filter(isnull("reason") | (col("reason") == "internal_code"))
    )


def kept_lines(validated: DataFrame) -> DataFrame:
    """Return the valid lines to load into the warehouse, with ``invoice_date`` parsed."""
    return _with_parsed_date(validated.filter(isnull("reason")))


def get_invalid_date_lines(validated: DataFrame) -> DataFrame:
    """Return the lines rejected for an invalid date, in their raw form."""
    return validated.filter(col("reason") == "bad_date").drop(*_SCREENING_COLUMNS)


def require_valid_dates(validated: DataFrame) -> None:
    """Raise if any line was rejected for an invalid date. Lines rejected by earlier rules are ignored."""
    invalid_row = (
        get_invalid_date_lines(validated).select("invoice_id", "invoice_date").first()
    )
    if invalid_row:
        raise DataQualityError(
            f"invoice {invalid_row.invoice_id} has the bad date {invalid_row.invoice_date!r}"
        )


def clean(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, strict: bool = False
) -> DataFrame:
    """Remove duplicates, returns, lines without a customer, invalid amounts, outliers and bad dates.

    The input may still use the export's headers. Columns beyond the eight standard fields are kept and included in
    duplicate detection. With ``strict``, a bad date on an otherwise clean line raises an error.
    """
    validated = validate_lines(
        filter_valid_sales(rename_columns(standardize_columns(raw)), rules), rules
    )
    if strict:
        require_valid_dates(validated)
    return get_cleaned_lines(validated)


def prepare_sales_lines(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, texts: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Clean and normalize in one step, for jobs that don't report on rejected lines.

    Pass only the required text columns in ``texts`` to avoid materializing the others.
    """
    unused = ["invoice_date", *(name for name in TEXT_FIELDS if name not in texts)]
    return kept_lines(
        validate_lines(
            filter_valid_sales(raw, rules),
            rules,
            lambda lines: normalize_text(lines.drop(*unused), rules),
        )
    )


def cleaning_audit(validated: DataFrame) -> DataFrame:
    """Return one row per rule with its input, dropped and output line counts."""
    totals = validated.agg(
        sum_or_zero("copies").alias("raw_lines"),
        sum_or_zero(col("copies") - 1).alias("duplicate"),
        *(count_if(col("reason") == reason).alias(reason) for reason in REASONS[1:]),
    )
    steps = []
    lines_in = col("raw_lines")
    for step, reason in enumerate(REASONS, start=1):
        lines_out = lines_in - col(reason)
        steps.append(
            struct(
                lit(step).alias("step"),
                lit(reason).alias("rule"),
                lines_in.alias("lines_in"),
                col(reason).alias("dropped"),
                lines_out.alias("lines_out"),
            )
        )
        lines_in = lines_out
    return totals.select(inline(array(*steps)))


def rejected_lines(raw: DataFrame, validated: DataFrame) -> DataFrame:
    """Return every rejected raw line with its reason. For duplicates, ``duplicate_of`` points to the first occurrence."""
    fields = _get_data_columns(raw)
    originals = validated.filter(col("copies") > 1).select(
        *fields, col("src_order").alias("duplicate_of")
    )
    duplicates = (
        lookup_join(raw, originals, fields, "inner")
        .filter(col("src_order") != col("duplicate_of"))
        .withColumn("reason", lit("duplicate"))
    )
    invalid_lines = validated.filter(isnotnull("reason"))
    rejected = duplicates.unionByName(invalid_lines, allowMissingColumns=True)
    return rejected.select("src_order", "reason", "duplicate_of", *fields)


def _get_data_columns(lines: DataFrame) -> list[str]:
    return [
        name
        for name in lines.columns
        if name not in (*_ARRIVAL_COLUMNS, "invoice_time")
    ]


def _plan_dedup_partitions(lines: DataFrame, digest: Column) -> tuple[int, list[int]]:
    """Return the partition count and the skewed row hashes to aggregate map-side. The count is 1 for small inputs.

    In-memory size depends on the input's compression ratio, so it is estimated from a sample.
    """
    min_partitions = (
        0
        if lines.isStreaming
        else math.ceil(files.estimate_input_bytes(lines) / _BYTES_PER_PART)
    )
    if min_partitions <= 1:
        return 1, []
    with short_lived_stages(lines.sparkSession):
        columns = digest.alias("digest"), _estimate_line_bytes(lines).alias("memory")
        sample = stage(lines.sample(_SAMPLE_SHARE, seed=0).select(*columns))
        memory_bytes = sample.agg(sum_or_zero("memory")).first()[0] / _SAMPLE_SHARE
        num_partitions = max(min_partitions, math.ceil(memory_bytes / _MEMORY_PER_PART))
        if num_partitions <= _FEW_PARTS:
            return 1, []
        return _cap_shuffle_partitions(
            lines.sparkSession, num_partitions
        ), _find_skewed_hashes(sample, num_partitions)


def _cap_shuffle_partitions(spark: SparkSession, parts: int) -> int:
    """Cap the partition count at the shuffle bypass-merge threshold, unless partitions would be too large for a task.

    Above the threshold, each map task buffers its entire input and spills what doesn't fit in memory.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return (
        bypass_threshold
        if bypass_threshold < parts <= bypass_threshold * _FEW_PARTS
        else parts
    )


def _estimate_line_bytes(lines: DataFrame) -> Column:
    lengths = (
        octet_length(col(quoted(name)).cast("string"))
        for name in _get_data_columns(lines)
    )
    return sum(
        (zeroifnull(length) + _FIELD_OVERHEAD for length in lengths),
        lit(_LINE_OVERHEAD).cast("long"),
    )


def _find_skewed_hashes(sample: DataFrame, parts: int) -> list[int]:
    """Return the hashes of the most duplicated lines. At most ``parts`` of them can exceed the average partition size."""
    counts = sample.groupBy("digest").count()
    return [
        row.digest
        for row in counts.filter(col("count") >= _SAMPLED_COPIES)
        .orderBy(desc("count"))
        .take(parts)
    ]


def _build_normalized_columns(lines: DataFrame, rules: Rules) -> dict[str, Column]:
    normalizers = {
        "stock_code": text.normalize_stock_code,
        "description": partial(text.normalize_description, rules=rules),
        "customer_id": text.normalize_customer_id,
        "country": text.normalize_country,
    }
    return {
        name: normalizers[name](name) for name in lines.columns if name in normalizers
    }


def _with_parsed_date(validated: DataFrame) -> DataFrame:
    return validated.withColumn("invoice_date", col("invoice_time")).drop(
        *_SCREENING_COLUMNS
    )
