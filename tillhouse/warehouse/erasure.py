"""Process customer erasure requests while preserving all sales totals.

Published warehouse files are never modified or deleted, so erasure can't happen in place. It writes a complete new
warehouse and exports whose files have never contained those customers. Retire the old one once readers have migrated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.money import sum_or_zero
from tillhouse.functions.text import normalize_customer_id
from tillhouse.operators.frames import create_small_dataframe
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.profile import require_same_rows
from tillhouse.schemas import CUSTOMERS, DIMENSION_SCHEMAS, FACT, Tables, to_ddl
from tillhouse.scratch import short_lived_stages, stage
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_export import write_csv
from tillhouse.sources.journal import Journal
from tillhouse.sources.sql_dump import write_sql_dump
from tillhouse.warehouse.releases import read_latest_release, read_tables_at_paths

# Customer ID of the placeholder dimension member that all erased customers' sales are reassigned to.
ERASED = "ERASED"

_RECEIPT_SCHEMA = "request_id bigint, members bigint, lines bigint"


def erase_customers(
    tables: Tables, requests: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Publish the tables without the requested customers in ``warehouse_dir``, with exports in ``csv`` and ``sql``.

    Returns a receipt per ``request_id`` with counts of matched members and fact lines. All tables are committed in one
    release, so an interrupted run is safe to retry. Fails if the directory already contains a requested customer.
    """
    spark = requests.sparkSession
    warehouse = Journal(spark, warehouse_dir)
    with short_lived_stages(spark):
        if "tables" not in warehouse.state:
            matched_customers = stage(
                match_requested_customers(requests, tables[CUSTOMERS])
            )
            output_tables = {
                **tables,
                **anonymize_customers(tables, matched_customers),
                "receipts": _build_receipts(requests, matched_customers, tables[FACT]),
            }
            paths = map_concurrently(
                spark,
                lambda name: [warehouse.write(output_tables[name], name)],
                output_tables,
            )
            receipt_paths = paths.pop("receipts")
            original_fact = tables[FACT]
            written_fact = read_tables_at_paths(warehouse, paths)[FACT]
            require_same_rows(
                {FACT: original_fact.drop("cliente_key")},
                {FACT: written_fact.drop("cliente_key")},
            )
            warehouse.commit(tables=paths, receipts=receipt_paths)
        elif not match_requested_customers(
            requests, read_latest_release(warehouse)[CUSTOMERS]
        ).isEmpty():
            raise FileExistsError(
                f"the files of {warehouse_dir} hold customers to be erased; erase into a new folder"
            )
    published = read_latest_release(warehouse)
    write_csv(spark, published, f"{warehouse_dir}/csv")
    write_sql_dump(spark, published, f"{warehouse_dir}/sql")
    return warehouse.read(warehouse.state.get("receipts", []), _RECEIPT_SCHEMA)


def match_requested_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Return distinct ``request_id`` and ``cliente_key`` pairs, matched exactly on the trimmed requested customer ID."""
    requested_ids = requests.select(
        "request_id", normalize_customer_id().alias("customer_id")
    )
    valid_ids = requested_ids.filter(~col("customer_id").isin("", ERASED))
    return (
        lookup_join(valid_ids, customers, ["customer_id"], "inner")
        .select("request_id", "cliente_key")
        .distinct()
    )


def anonymize_customers(
    tables: Tables, matched_customers: DataFrame
) -> dict[str, DataFrame]:
    """Remove ``matched_customers`` from the dimension and reassign their fact lines to the placeholder member."""
    customers = tables[CUSTOMERS]
    fact = tables[FACT]
    erased_keys = matched_customers.select("cliente_key").distinct()
    if erased_keys.isEmpty():
        return {CUSTOMERS: customers, FACT: fact}
    remaining = lookup_join(customers, erased_keys, ["cliente_key"], "anti")
    (placeholder_key,) = (
        customers.filter(col("customer_id") == ERASED).agg(F.min("cliente_key")).first()
    )
    if placeholder_key is None:
        all_keys = customers.select("cliente_key").union(fact.select("cliente_key"))
        (placeholder_key,) = all_keys.agg(F.max("cliente_key") + 1).first()
        placeholder = create_small_dataframe(
            fact.sparkSession,
            [(placeholder_key, ERASED, None)],
            to_ddl(DIMENSION_SCHEMAS[CUSTOMERS]),
        )
        remaining = remaining.unionByName(placeholder)
    joined = lookup_join(
        fact,
        erased_keys.withColumn("shared_key", lit(placeholder_key)),
        ["cliente_key"],
    )
    rekeyed = joined.withColumn(
        "cliente_key", coalesce("shared_key", "cliente_key")
    ).drop("shared_key")
    return {CUSTOMERS: remaining, FACT: rekeyed}


def _build_receipts(
    requests: DataFrame, matched_customers: DataFrame, fact: DataFrame
) -> DataFrame:
    line_counts = lookup_join(
        matched_customers, fact.groupBy("cliente_key").count(), ["cliente_key"]
    )
    by_request = (
        requests.select("request_id")
        .unionByName(line_counts, allowMissingColumns=True)
        .groupBy("request_id")
    )
    return by_request.agg(
        count("cliente_key").alias("members"), sum_or_zero("count").alias("lines")
    )
