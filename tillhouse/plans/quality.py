"""Jobs that examine raw lines and the stored warehouse for faults."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import audits, catalogue, invoices
from tillhouse.operators.profile import column_profile
from tillhouse.plans import inputs
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.sources.tables import read_tables, write_table
from tillhouse.warehouse import cleaning, outliers, quality


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing, distinct, blank and padded counts, min/max and the most frequent value."""
    return column_profile(inputs.raw_lines(spark, data_dir).drop("src_order"))


def cleaning_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write an audit table of input, dropped and remaining line counts for each cleaning rule."""
    validation_results = cleaning.get_validation_results(
        inputs.raw_lines(spark, data_dir), rules
    )
    return write_table(
        cleaning.cleaning_audit(validation_results), output_dir, "cleaning_audit"
    )


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile monthly raw amounts with warehouse revenue, broken down by cleaning rule."""
    return audits.revenue_reconciliation(
        cleaning.get_validation_results(inputs.raw_lines(spark, data_dir), rules)
    )


def raw_monthly_drift(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure month-over-month distribution drift in raw lines to detect source changes early."""
    return audits.monthly_drift(inputs.raw_lines(spark, data_dir), rules)


def split_customer_ids(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find customers duplicated in the warehouse because their IDs are formatted inconsistently."""
    return audits.split_customer_ids(
        inputs.read_cleaned_sales(spark, data_dir, rules, "customer_id")
    )


def rejected_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine each raw line rejected by the load, along with the first rule it fails."""
    raw_lines = inputs.raw_lines(spark, data_dir)
    return write_table(
        cleaning.rejected_lines(raw_lines, cleaning.validate_lines(raw_lines, rules)),
        output_dir,
        "rejected_lines",
    )


def outlier_fences(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact quartiles, upper fences and outlier counts for quantity, then for price."""
    return outliers.build_fence_report(
        _read_distinct_sales(spark, data_dir, rules), rules
    )


def approx_outlier_fences(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the outlier fences using bounded-size quantile sketches."""
    return outliers.build_approximate_fence_report(
        _read_distinct_sales(spark, data_dir, rules), rules
    )


def repeated_outlier_trimming(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Trim outliers iteratively until none remain, to show how far a single pass is from convergence."""
    return outliers.trim_until_stable(
        _read_distinct_sales(spark, data_dir, rules), rules
    )


def invoice_headers(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate raw lines into invoice headers and flag invoices with conflicting lines."""
    return invoices.invoice_headers(inputs.raw_lines(spark, data_dir), rules)


def duplicate_invoices(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find invoices resubmitted under a different invoice ID within 30 minutes."""
    return invoices.duplicate_invoices(inputs.raw_lines(spark, data_dir), rules)


def near_duplicate_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all product descriptions that differ only by a typo."""
    return catalogue.near_duplicate_descriptions(inputs.raw_lines(spark, data_dir))


def recoded_product_groups(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group stock codes connected by shared descriptions to find products sold under multiple codes."""
    return catalogue.recoded_product_groups(inputs.raw_lines(spark, data_dir), rules)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six summary metrics of the fact table as numeric values and formatted strings."""
    return quality.quality_report(inputs.fact(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the five warehouse tables."""
    return quality.count_table_rows(read_tables(spark, data_dir))


def warehouse_integrity_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check referential integrity and derived amounts, and write the failing rows to a findings table."""
    tables = read_tables(spark, data_dir)
    findings = write_table(
        quality.integrity_findings(tables), output_dir, "integrity_findings"
    )
    return quality.build_integrity_report(tables, findings)


def _read_distinct_sales(spark: SparkSession, data_dir: str, rules: Rules) -> DataFrame:
    return cleaning.drop_exact_duplicates(
        cleaning.filter_valid_sales(inputs.raw_lines(spark, data_dir), rules)
    )
