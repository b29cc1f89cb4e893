"""DuckDB reference queries for the export jobs, run against their source tables."""

from tillhouse.schemas import DIMENSION_SCHEMAS, FACT, WAREHOUSE_SCHEMAS


def _control_totals_sql(missing_count_alias: str, empty_is_missing: bool) -> str:
    selects = []
    for table, columns in WAREHOUSE_SCHEMAS.items():
        for position, (column, data_type) in enumerate(columns.items(), start=1):
            is_string = data_type == "string"
            is_numeric = data_type in ("int", "bigint", "double")
            value_expr = (
                f"nullif({column}, '')" if is_string and empty_is_missing else column
            )
            text_length = f"coalesce(sum(length({column})), 0)" if is_string else "NULL"
            number_sum = f"coalesce(fsum({column}), 0)" if is_numeric else "NULL"
            selects.append(f"""
                SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
                       count(*) AS row_count, count(*) - count({value_expr}) AS {missing_count_alias},
                       count(DISTINCT {value_expr}) AS distinct_count,
                       {text_length}::BIGINT AS text_length, {number_sum}::DOUBLE AS number_sum
                FROM {table}""")
    return " UNION ALL ".join(selects)


def _insert_statements_sql(table: str) -> str:
    values = []
    for column, data_type in WAREHOUSE_SCHEMAS[table].items():
        literal_expr = f"{column}::VARCHAR"
        if data_type in ("string", "date"):
            literal_expr = rf"'''' || replace(replace({literal_expr}, '\', '\\'), '''', '\''') || ''''"
        values.append(f"coalesce({literal_expr}, 'NULL')")
    column_list = ", ".join(f"`{column}`" for column in WAREHOUSE_SCHEMAS[table])
    return f"""
        SELECT '{table}' AS table_name,
               'INSERT INTO `{table}` ({column_list}) VALUES (' || concat_ws(', ', {", ".join(values)}) || ');' AS statement
        FROM {table}"""


WAREHOUSE_CSV_EXPORT = _control_totals_sql("empty_count", empty_is_missing=True)
WAREHOUSE_DATABASE_LOAD = _control_totals_sql("null_count", empty_is_missing=False)
WAREHOUSE_SQL_DUMP = " UNION ALL ".join(map(_insert_statements_sql, WAREHOUSE_SCHEMAS))
WAREHOUSE_RESTORE_FROM_DUMP = " UNION ALL BY NAME ".join(
    f"SELECT '{table}' AS table_name, * FROM {table}"
    for table in (FACT, *DIMENSION_SCHEMAS)
)
