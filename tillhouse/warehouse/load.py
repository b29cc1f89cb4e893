"""Full load: build a star schema from sales CSV files or raw lines, save it to the catalog and export it as CSV."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import DataQualityError
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import FACT, WAREHOUSE_SCHEMAS, Tables
from tillhouse.scratch import ScratchDirectory, short_lived_stages
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources import catalog, csv_export, sales_csv
from tillhouse.sources.tables import write_table
from tillhouse.warehouse import cleaning, gate, quality, star


@dataclass(frozen=True)
class InputOptions:
    """Options for reading and validating the input sales files.

    Attributes:
        extra_columns: Allow extra columns. They are included in deduplication and then dropped.
        timestamp_formats: If given, parse each file's timestamps with the format that matches the most lines.
        gated: Validate each file in isolation first, and load only the usable ones.
        multi_line: Allow quoted line breaks and extra columns. Each file is then read by a single task, malformed
            input is an error, and the other options don't apply.
    """

    extra_columns: bool = False
    timestamp_formats: Sequence[str] = ()
    gated: bool = False
    multi_line: bool = False

    def __post_init__(self) -> None:
        if self.multi_line and (self.timestamp_formats or self.gated):
            raise ValueError(
                "files with line breaks in their fields can't be judged one by one"
            )


@dataclass(frozen=True)
class LoadResult:
    """The tables and reports written by a load.

    Attributes:
        tables: The five warehouse tables, read from the catalog.
        reports: Quarantined lines and load metrics. Each is saved alongside the warehouse as a system
            table, with an underscore prefixed to its name.
        traced_fact: If requested, the fact table with each line's ``src_order``, for row-level lineage.
    """

    tables: dict[str, DataFrame]
    reports: dict[str, DataFrame]
    traced_fact: DataFrame | None


def ingest_files(
    spark: SparkSession, input_path: str, data_dir: str
) -> dict[str, DataFrame]:
    """Ingest sales files into ``data_dir``, overwriting its raw lines, quarantine table and file report."""
    with short_lived_stages(spark):
        validated = sales_csv.validate_files(spark, input_path)
        tables = {
            "invoice_lines": sales_csv.get_accepted_lines(validated).drop("line_no"),
            "csv_quarantine": sales_csv.failed_lines(validated),
            "csv_file_report": sales_csv.build_file_report(validated),
        }
        return map_concurrently(
            spark, lambda name: write_table(tables[name], data_dir, name), tables
        )


def load_warehouse(
    raw_lines: DataFrame,
    database: str,
    rules: Rules = DEFAULT_RULES,
    *,
    strict: bool = False,
    allow_empty: bool = False,
    trace: bool = False,
) -> LoadResult:
    """Build the star schema from raw lines in staging, validate its keys, and then swap it into the catalog.

    Fails if no valid lines remain, unless ``allow_empty`` is set. Lines whose only error is an invalid date are
    quarantined or, with ``strict``, fail the load. A failed load leaves all tables unchanged.
    """
    spark = raw_lines.sparkSession
    trace_dir = ScratchDirectory(spark, "trace") if trace else None
    with short_lived_stages(spark):
        validated = _validate_raw_lines(raw_lines, rules, strict, allow_empty)
        return _replace_star_schema(
            validated, database, rules, {}, lambda _: {}, trace_dir
        )


def run_etl(
    spark: SparkSession,
    input_path: str,
    database: str,
    csv_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
    delivery: InputOptions = InputOptions(),
    *,
    strict: bool = False,
    allow_empty: bool = False,
) -> LoadResult:
    """Load the sales files under ``input_path`` as ``load_warehouse`` does, and export the tables to ``csv_dir``.

    Malformed files and lines are quarantined. The export is overwritten only after the new tables are swapped in.
    """
    if csv_dir:
        csv_export.validate_overwrite_targets(spark, WAREHOUSE_SCHEMAS, csv_dir)
    with short_lived_stages(spark):
        raw_lines, reports = _read_input_files(
            spark, input_path, database, delivery, rules, strict
        )
        result = _replace_star_schema(
            _validate_raw_lines(raw_lines, rules, strict, allow_empty),
            database,
            rules,
            reports,
            _build_post_load_reports,
        )
    if csv_dir:
        csv_export.write_csv(spark, result.tables, csv_dir)
    return result


def _read_input_files(
    spark: SparkSession,
    path: str,
    database: str,
    delivery: InputOptions,
    rules: Rules,
    strict: bool,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the raw lines to load, along with the failed-line and file reports."""
    if delivery.multi_line:
        return sales_csv.read_multi_line_csv(spark, path), {}
    validated = sales_csv.validate_files(spark, path, delivery.extra_columns)
    lines = sales_csv.get_accepted_lines(validated).drop("line_no")
    file_report = sales_csv.build_file_report(validated)
    if delivery.timestamp_formats:
        lines = sales_csv.parse_timestamps_per_file(lines, delivery.timestamp_formats)
    if delivery.gated:
        # Save the verdicts immediately so they are available if the quality gate fails the load.
        catalog.get_or_create_database(spark, database)
        verdicts = catalog.save_table(
            database, "_verdicts", gate.assess_file_quality(lines, file_report, rules)
        )
        lines = gate.admit(lines, verdicts, strict)
    return lines.drop("file_name"), {
        "failed_lines": sales_csv.failed_lines(validated),
        "files": file_report,
    }


def _validate_raw_lines(
    raw_lines: DataFrame, rules: Rules, strict: bool, allow_empty: bool
) -> DataFrame:
    validated = cleaning.validate_for_load(raw_lines, rules)
    if strict:
        cleaning.require_valid_dates(validated)
    if not allow_empty and cleaning.kept_lines(validated).isEmpty():
        rejection_summary = ", ".join(
            f"{line_count} for {reason}"
            for reason, line_count in validated.groupBy("reason").count().collect()
        )
        raise DataQualityError(
            f"nothing was loaded, as no line would be kept: {rejection_summary or 'none could be read'}"
        )
    return validated


def _build_post_load_reports(tables: Tables) -> Tables:
    return {
        "row_counts": quality.count_table_rows(tables),
        "quality_report": quality.quality_report(tables[FACT]),
    }


def _replace_star_schema(
    validated: DataFrame,
    database: str,
    rules: Rules,
    input_reports: Tables,
    build_reports: Callable[[Tables], Tables],
    trace_dir: ScratchDirectory | None = None,
) -> LoadResult:
    """Write the five tables and all reports, validate them, and swap them in. The fact table joins run only once."""
    spark = validated.sparkSession
    lines = cleaning.kept_lines(validated)
    table_swap = catalog.TableSwap(spark, database)

    def write_reports(**reports: DataFrame) -> None:
        map_concurrently(
            spark, lambda name: table_swap.write(f"_{name}", reports[name]), reports
        )

    invalid_date_lines = cleaning.get_invalid_date_lines(validated)
    audit = cleaning.cleaning_audit(validated)
    dimensions, _ = run_concurrently(
        spark,
        partial(star.build_dimensions, lines, table_swap.write),
        partial(
            write_reports,
            bad_dates=invalid_date_lines,
            cleaning_audit=audit,
            **input_reports,
        ),
    )
    fact = star.fact_table(lines, dimensions, rules)
    traced_fact = trace_dir.store(fact) if trace_dir else None
    tables = {
        **dimensions,
        FACT: table_swap.write(FACT, (traced_fact or fact).drop("src_order")),
    }
    run_concurrently(
        spark,
        partial(quality.require_no_orphans, tables),
        partial(write_reports, **build_reports(tables)),
    )

    published = table_swap.swap()
    reports = {
        name.removeprefix("_"): table
        for name, table in published.items()
        if name not in WAREHOUSE_SCHEMAS
    }
    return LoadResult(
        {name: published[name] for name in WAREHOUSE_SCHEMAS}, reports, traced_fact
    )
