"""Streaming ingestion jobs: file parsing, cleaning, and surrogate key resolution for the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_distinct,
    exists,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.calendar import parse_invoice_date
from tillhouse.functions.lines import (
    first_matching_condition,
    is_internal_code,
    sale_rejection_conditions,
)
from tillhouse.functions.money import line_amount, sum_or_zero
from tillhouse.functions.text import (
    normalize_country,
    normalize_customer_id,
    normalize_stock_code,
)
from tillhouse.operators.frames import get_shuffle_partitions, union_all
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import (
    CUSTOMERS,
    LINE_FIELDS,
    TABLE_SCHEMAS,
    Tables,
    to_ddl,
    surrogate_key,
)
from tillhouse.scratch import stage
from tillhouse.session import map_concurrently
from tillhouse.sources import sales_csv
from tillhouse.sources.journal import Journal
from tillhouse.streaming.runner import (
    distinct_lines,
    for_each_batch,
    without_redeliveries,
)
from tillhouse.streaming.tables import StreamTable, write_all
from tillhouse.warehouse import cleaning, star
from tillhouse.warehouse.outliers import MEASURES, Fence, compute_iqr_fence

# Batch id used to seed a table with existing rows before the stream's first batch.
_SEED_BATCH_ID = -1


def ingest_csv(scanned_lines: DataFrame, folder: str) -> DataStreamWriter:
    """Load each incoming sales file once into the ``raw``, ``quarantine`` and ``files`` tables.

    ``scanned_lines`` is a stream from ``read_sales_files``. Files must be fully written when they arrive.
    """
    spark = scanned_lines.sparkSession
    lineage_ddl = "file_name string, line_no bigint"
    raw = StreamTable.create(
        spark, f"{folder}/raw", f"{lineage_ddl}, {to_ddl(LINE_FIELDS)}"
    )
    quarantine = StreamTable.create(
        spark, f"{folder}/quarantine", f"{lineage_ddl}, reason string, line_text string"
    )
    seen_files = StreamTable.create(
        spark, f"{folder}/files", "file_name string, header_ok boolean"
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        validated = sales_csv.validate_scanned_lines(batch)
        accepted = sales_csv.get_accepted_lines(validated)
        failed = sales_csv.failed_lines(validated)
        write_all(
            batch_id,
            {
                raw: accepted,
                quarantine: failed,
                seen_files: validated.filter("is_header"),
            },
        )

    return for_each_batch(scanned_lines, folder, load_batch)


def build_ingest_report(
    seen_files: DataFrame, raw: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Return one row of metrics per file processed by ``ingest_csv``, computed from its output tables."""
    loaded = raw.select(
        "file_name", "quantity", "invoice_id", lit(True).alias("is_loaded")
    )
    return (
        union_all([seen_files, loaded, quarantine.select("file_name", "reason")])
        .groupBy("file_name")
        .agg(
            bool_and("header_ok").alias("header_ok"),
            count("is_loaded").alias("loaded_lines"),
            count("reason").alias("failed_lines"),
            sum_or_zero("quantity").alias("units"),
            count_distinct("invoice_id").alias("invoice_count"),
        )
    )


def clean_lines(
    feed: DataFrame, folder: str, fact: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Append each distinct line to the ``clean`` table, or to ``quarantine`` with its rejection reason.

    Outlier fences are computed from the existing ``fact`` table on the first run and persisted, so validation
    results don't depend on arrival time or restarts.
    """
    spark = feed.sparkSession
    clean_columns = {
        **LINE_FIELDS,
        "invoice_date": "timestamp_ntz",
        "revenue": "double",
    }
    clean = StreamTable.create(spark, f"{folder}/clean", to_ddl(clean_columns))
    quarantine = StreamTable.create(
        spark, f"{folder}/quarantine", f"{to_ddl(LINE_FIELDS)}, reason string"
    )
    fence_journal = Journal(spark, f"{folder}/fences")
    if not fence_journal.state:
        fence_journal.commit(
            **{measure: compute_iqr_fence(fact, measure, rules) for measure in MEASURES}
        )
    rejection_conditions = {
        **sale_rejection_conditions(rules),
        "bad_date": parse_invoice_date(rules=rules).isNull(),
        "quantity_outlier": Fence(*fence_journal.state["quantity"]).is_exceeded(),
        "price_outlier": Fence(*fence_journal.state["unit_price"]).is_exceeded(),
        "internal_code": is_internal_code(normalize_stock_code(), rules),
    }

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        validated = stage(
            batch.withColumn("reason", first_matching_condition(rejection_conditions)),
            spark,
        )
        accepted = cleaning.normalize_text(validated.filter(isnull("reason")), rules)
        derived_columns = {
            "invoice_date": parse_invoice_date(rules=rules),
            "revenue": line_amount(),
        }
        write_all(
            batch_id,
            {
                clean: accepted.withColumns(derived_columns),
                quarantine: validated.filter(isnotnull("reason")),
            },
        )

    return for_each_batch(distinct_lines(feed), folder, route_batch)


def look_up_keys(
    feed: DataFrame, folder: str, dimensions: Tables, rules: Rules = DEFAULT_RULES
) -> DataStreamWriter:
    """Append lines whose dimension keys all resolve to the ``staging`` table, and the rest to ``waiting``."""
    spark = feed.sparkSession
    keys = [surrogate_key(name) for name in dimensions]
    schema = to_ddl(
        {
            **TABLE_SCHEMAS["invoice_feed"],
            **dict.fromkeys(keys, "bigint"),
            "is_resolved": "boolean",
        }
    )
    staging, waiting = (
        StreamTable.create(spark, f"{folder}/{name}", schema)
        for name in ("staging", "waiting")
    )
    key_lookups = map_concurrently(
        spark,
        lambda name: stage(star.build_key_lookup(dimensions[name], name)),
        dimensions,
    )

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        # Run the joins in the caller's session, where adaptive query execution can split skewed partitions.
        lines = stage(cleaning.normalize_text(batch, rules), spark)
        is_resolved = ~exists(array(*keys), isnull)
        keyed_lines = stage(
            star.with_dimension_keys(lines, key_lookups).withColumn(
                "is_resolved", is_resolved
            )
        )
        write_all(
            batch_id,
            {
                staging: keyed_lines.filter("is_resolved"),
                waiting: keyed_lines.filter(~col("is_resolved")),
            },
        )

    return for_each_batch(without_redeliveries(feed), folder, route_batch)


def upsert_customers(
    feed: DataFrame, folder: str, stored: DataFrame
) -> DataStreamWriter:
    """Seed the ``customers`` table from the ``stored`` dimension, then upsert customers with their latest country.

    A new customer's surrogate key is assigned on first arrival and never changes. Their country comes from the line
    with the lowest ``src_order``, so late data may still correct it. The table is hash-partitioned, and each batch
    reads only the partitions containing its customers, in a single scan.
    """
    spark = feed.sparkSession
    schema = (
        "customer_id string, cliente_key bigint, country string, is_new boolean,"
        " last_country string, last_received_at timestamp_ntz"
    )
    partition_expr = f"pmod(xxhash64(customer_id), {get_shuffle_partitions(spark)})"
    customers = StreamTable.create(
        spark,
        f"{folder}/customers",
        schema,
        ["customer_id"],
        partition_expr,
        track="cliente_key",
    )
    key_journal = Journal(spark, f"{folder}/stored_keys")
    if not key_journal.state:
        key_journal.commit(highest=stored.agg(F.max("cliente_key")).first()[0] or 0)
    if not customers.has_batch(_SEED_BATCH_ID):
        seed = stored.groupBy("customer_id").agg(
            F.min("cliente_key").alias("cliente_key"),
            min_by("country", "cliente_key").alias("country"),
        )
        customers.write(seed.withColumn("is_new", lit(False)), _SEED_BATCH_ID)
    customer_aggregates = (
        cleaning.drop_missing_customers(feed)
        .groupBy(normalize_customer_id().alias("customer_id"))
        .agg(
            F.min("src_order").alias("first_seen"),
            normalize_country(min_by("country", "src_order")).alias("first_country"),
            normalize_country(max_by("country", "src_order")).alias("last_country"),
            F.max("received_at").alias("last_received_at"),
        )
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        updates = stage(batch, spark)
        existing = customers.read(updates.select("customer_id"), near=updates).drop(
            "last_country", "last_received_at"
        )
        joined = stage(
            updates.join(existing, "customer_id", "left").fillna({"is_new": True})
        )
        max_key = max(key_journal.state["highest"], customers.highest or 0)
        inserts = star.assign_surrogate_keys(
            joined.filter(isnull("cliente_key")).drop("cliente_key"), CUSTOMERS, max_key
        )
        country = when(col("is_new"), col("first_country")).otherwise(col("country"))
        upserts = union_all([joined.filter(isnotnull("cliente_key")), inserts])
        customers.write(upserts.withColumn("country", country), batch_id)

    return for_each_batch(customer_aggregates, folder, upsert_batch)
