"""ETL jobs that load sales files and raw lines into a star schema, end to end or one stage at a time."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import inputs
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import (
    CUSTOMERS,
    DATES,
    DIMENSION_SCHEMAS,
    FACT,
    LINE_FIELDS,
    PRODUCTS,
    REGIONS,
    WAREHOUSE_SCHEMAS,
)
from tillhouse.scratch import ScratchDirectory, short_lived_stages, stage
from tillhouse.sources import sales_csv
from tillhouse.sources.catalog import get_or_create_database
from tillhouse.sources.tables import resolve_output_folder, read_table, write_table
from tillhouse.warehouse import cleaning, enrichment, gate, quality, resumable, star
from tillhouse.warehouse.load import ingest_files, load_warehouse, run_etl
from tillhouse.warehouse.releases import read_published


def etl_csv_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full ETL on the archived sales files, and return the written fact rows with dimension attributes."""
    csv_dir = f"{resolve_output_folder(spark, output_dir)}/csv"
    target_db = get_or_create_database(spark, database, output_dir)
    with _restore_to_temp_dir(spark, data_dir) as source_dir:
        result = run_etl(
            spark,
            source_dir,
            target_db,
            csv_dir,
            rules,
            strict=strict,
            allow_empty=not database,
        )
    return star.with_attributes(
        result.tables[FACT], result.tables, DIMENSION_SCHEMAS
    ).select(
        *WAREHOUSE_SCHEMAS[FACT],
        "stock_code",
        "description",
        "customer_id",
        "customer_country",
        "date",
        "country",
    )


def ingest_sales_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived sales files into a raw table, numbered in file order, and quarantine rejected lines."""
    with _restore_to_temp_dir(spark, data_dir) as source_dir:
        return ingest_files(
            spark, source_dir, resolve_output_folder(spark, output_dir)
        )["invoice_lines"]


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid archived CSV lines with their location and rejection reason, and write a per-file report."""
    validated = stage(
        sales_csv.validate_archived_lines(
            read_table(spark, data_dir, "invoice_csv")
        ).drop(*LINE_FIELDS)
    )
    write_table(sales_csv.build_file_report(validated), output_dir, "csv_file_report")
    return write_table(sales_csv.failed_lines(validated), output_dir, "csv_quarantine")


def csv_delivery_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Dry-run the full load for each archived sales file, and write its data quality verdict."""
    with _restore_to_temp_dir(spark, data_dir) as source_dir:
        validated = sales_csv.validate_files(spark, source_dir)
        lines = sales_csv.get_accepted_lines(validated).drop("line_no")
        report = sales_csv.build_file_report(validated)
        return write_table(
            gate.assess_file_quality(lines, report, rules), output_dir, "csv_verdicts"
        )


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the five warehouse tables from raw lines, and return the fact rows with their source position."""
    raw = inputs.raw_lines(spark, data_dir)
    target_db = get_or_create_database(spark, database, output_dir)
    return load_warehouse(
        raw, target_db, rules, allow_empty=not database, trace=True
    ).traced_fact


def etl_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stop and resume the staged load after cleaning and between tables, then summarize the published tables."""
    warehouse_dir = f"{resolve_output_folder(spark, output_dir)}/warehouse"
    for stop_after in (resumable.CLEAN_STAGE, CUSTOMERS, resumable.PUBLISH_STAGE):
        resumable.run_staged_load(
            inputs.raw_lines(spark, data_dir),
            warehouse_dir,
            "initial",
            rules,
            stop_after,
        )
    return quality.summarize_tables(read_published(spark, warehouse_dir))


def clean_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Clean the raw lines. Lines with an invalid date are quarantined or, with ``strict``, fail the job."""
    validated = cleaning.validate_lines(
        cleaning.filter_valid_sales(inputs.raw_lines(spark, data_dir), rules), rules
    )
    if strict:
        cleaning.require_valid_dates(validated)
    write_table(cleaning.get_invalid_date_lines(validated), output_dir, "bad_dates")
    return cleaning.get_cleaned_lines(validated)


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical raw lines, keeping the first occurrence. No other cleaning rule is applied."""
    return cleaning.drop_exact_duplicates(inputs.raw_lines(spark, data_dir))


def normalize_lines(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Normalize the text columns of all raw lines, and drop lines with an internal stock code."""
    return cleaning.normalize(inputs.raw_lines(spark, data_dir), rules)


def enrich_lines(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each cleaned sales line with monetary columns, its invoice total and calendar attributes."""
    money_columns = (
        "revenue",
        "cogs",
        "gross_profit",
        "gross_margin_pct",
        "ticket_value",
    )
    calendar_columns = ("date", "year", "month", "quarter", "week", "day_of_week")
    enriched = enrichment.enrich(
        inputs.read_cleaned_sales(spark, data_dir, rules, "invoice_id"), rules
    )
    return enriched.select("src_order", "invoice_id", *money_columns, *calendar_columns)


def invoice_totals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the cleaned sales lines into a total per invoice."""
    return enrichment.invoice_totals(
        enrichment.with_money(
            inputs.read_cleaned_sales(spark, data_dir, rules, "invoice_id")
        )
    )


def product_dimension(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the product dimension with each stock code's first description and surrogate keys in first-sale order."""
    return star.build_dimension(
        inputs.read_cleaned_sales(spark, data_dir, rules, "stock_code", "description"),
        PRODUCTS,
    )


def customer_dimension(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the customer dimension with each customer's first country and surrogate keys in first-sale order."""
    return star.build_dimension(
        inputs.read_cleaned_sales(spark, data_dir, rules, "customer_id", "country"),
        CUSTOMERS,
    )


def date_dimension(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the date dimension with each sale date's calendar attributes and surrogate keys in date order."""
    return star.build_dimension(
        inputs.read_cleaned_sales(spark, data_dir, rules), DATES
    )


def region_dimension(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the region dimension with one row per country of sale and surrogate keys in first-sale order."""
    return star.build_dimension(
        inputs.read_cleaned_sales(spark, data_dir, rules, "country"), REGIONS
    )


@contextmanager
def _restore_to_temp_dir(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Restore the archived files to a temporary directory. On exit, delete it and any data staged in the block."""
    with short_lived_stages(spark):
        temp_dir = ScratchDirectory(spark, "sales-files").path
        sales_csv.restore_files(read_table(spark, data_dir, "invoice_csv"), temp_dir)
        yield temp_dir
