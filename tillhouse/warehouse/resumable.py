"""A staged warehouse load that resumes after the last committed stage and publishes all five tables atomically."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.errors import DataQualityError
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.schemas import (
    DIMENSION_SCHEMAS,
    FACT,
    TABLE_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    to_ddl,
)
from tillhouse.scratch import short_lived_stages
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.journal import Journal
from tillhouse.warehouse import cleaning, quality, star

CLEAN_STAGE = "clean"
PUBLISH_STAGE = "publish"
STAGES = (CLEAN_STAGE, *DIMENSION_SCHEMAS, FACT, PUBLISH_STAGE)

_STAGE_SCHEMAS = {
    CLEAN_STAGE: {**TABLE_SCHEMAS["invoice_lines"], "invoice_date": "timestamp_ntz"},
    **WAREHOUSE_SCHEMAS,
}


def run_staged_load(
    raw_df: DataFrame,
    warehouse_dir: str,
    run_id: str,
    rules: Rules = DEFAULT_RULES,
    stop_after: str = PUBLISH_STAGE,
) -> list[str]:
    """Start or resume the run identified by ``run_id``, and return the stages executed by this call.

    A stage is committed once its output is complete, and is skipped when the run resumes. Until the publish stage,
    ``read_published`` still returns the previous release. New input requires a new ``run_id``.
    """
    if stop_after not in STAGES:
        raise ValueError(f"stop_after must be one of {', '.join(STAGES)}")
    warehouse_journal = Journal(raw_df.sparkSession, warehouse_dir)
    published_runs = warehouse_journal.state.get("runs", [])
    if run_id in published_runs:
        return []

    run_journal = Journal(raw_df.sparkSession, f"{warehouse_dir}/runs/{run_id}")
    pending_stages = [
        name
        for name in STAGES[: STAGES.index(stop_after) + 1]
        if name not in run_journal.state
    ]
    for stage_group in ([CLEAN_STAGE], DIMENSION_SCHEMAS, [FACT]):
        if ready_stages := [name for name in stage_group if name in pending_stages]:
            with short_lived_stages(run_journal.spark):
                run_journal.commit(
                    **map_concurrently(
                        run_journal.spark,
                        lambda name: run_journal.write(
                            _build_stage(name, raw_df, run_journal, rules), name
                        ),
                        ready_stages,
                    )
                )
    if PUBLISH_STAGE in pending_stages:
        _validate_run(run_journal)
        warehouse_journal.commit(
            tables={table: [run_journal.state[table]] for table in WAREHOUSE_SCHEMAS},
            runs=[*published_runs, run_id],
        )
    return pending_stages


def _build_stage(
    name: str, raw_df: DataFrame, run_journal: Journal, rules: Rules
) -> DataFrame:
    if name == CLEAN_STAGE:
        return cleaning.prepare_sales_lines(raw_df, rules)
    if name == FACT:
        dimensions = {
            dimension: _read_stage_output(run_journal, dimension)
            for dimension in DIMENSION_SCHEMAS
        }
        return star.fact_table(
            _read_stage_output(run_journal, CLEAN_STAGE), dimensions, rules
        ).drop("src_order")
    return star.build_dimension(_read_stage_output(run_journal, CLEAN_STAGE), name)


def _validate_run(run_journal: Journal) -> None:
    tables = {name: _read_stage_output(run_journal, name) for name in WAREHOUSE_SCHEMAS}
    cleaned_count, fact_count, *_ = run_concurrently(
        run_journal.spark,
        _read_stage_output(run_journal, CLEAN_STAGE).count,
        tables[FACT].count,
        partial(
            quality.require_unique_keys,
            {name: tables[name] for name in DIMENSION_SCHEMAS},
            without_gaps=True,
        ),
        partial(quality.require_no_orphans, tables),
    )
    if cleaned_count != fact_count:
        raise DataQualityError(
            f"{cleaned_count} cleaned lines gave {fact_count} fact rows"
        )


def _read_stage_output(run_journal: Journal, name: str) -> DataFrame:
    return run_journal.read([run_journal.state[name]], to_ddl(_STAGE_SCHEMAS[name]))
