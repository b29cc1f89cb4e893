"""Table names and schemas for the input tables and the warehouse.

Warehouse names are in Spanish: ventas (sales), producto (product), cliente (customer), fecha (date).
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

FACT = "fact_ventas"
PRODUCTS = "dim_producto"
CUSTOMERS = "dim_cliente"
DATES = "dim_fecha"
REGIONS = "dim_region"

LINE_FIELDS = {
    "invoice_id": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "bigint",
    "invoice_date": "string",
    "unit_price": "double",
    "customer_id": "string",
    "country": "string",
}

# The first column of a dimension is its surrogate key, the second its natural key.
DIMENSION_SCHEMAS = {
    PRODUCTS: {
        "producto_key": "bigint",
        "stock_code": "string",
        "description": "string",
    },
    CUSTOMERS: {"cliente_key": "bigint", "customer_id": "string", "country": "string"},
    DATES: {
        "fecha_key": "bigint",
        "date": "date",
        "year": "int",
        "month": "int",
        "quarter": "int",
        "week": "int",
        "day_of_week": "string",
        "month_name": "string",
    },
    REGIONS: {"region_key": "bigint", "country": "string"},
}

WAREHOUSE_SCHEMAS = {
    **DIMENSION_SCHEMAS,
    FACT: {
        "invoice_id": "string",
        "producto_key": "bigint",
        "cliente_key": "bigint",
        "fecha_key": "bigint",
        "region_key": "bigint",
        "quantity": "bigint",
        "unit_price": "double",
        "revenue": "double",
        "cogs": "double",
        "gross_profit": "double",
        "gross_margin_pct": "double",
        "ticket_value": "double",
    },
}

TABLE_SCHEMAS = {
    "invoice_lines": {"src_order": "bigint", **LINE_FIELDS},
    "invoice_feed": {
        "src_order": "bigint",
        "received_at": "timestamp_ntz",
        **LINE_FIELDS,
    },
    "invoice_csv": {"file_name": "string", "line_no": "bigint", "line_bytes": "binary"},
    "slicer_choices": {
        "choice_id": "bigint",
        "countries": "array<string>",
        "years": "array<int>",
        "months": "array<int>",
    },
    "product_costs": {
        "cost_id": "bigint",
        "stock_code": "string",
        "valid_from": "date",
        "unit_cost": "double",
    },
    "erasure_requests": {
        "request_id": "bigint",
        "customer_id": "string",
        "requested_at": "timestamp_ntz",
    },
    **WAREHOUSE_SCHEMAS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def surrogate_key(dimension: str) -> str:
    """Return the dimension's surrogate key column, which the fact table references."""
    return list(DIMENSION_SCHEMAS[dimension])[0]


def get_natural_key(dimension: str) -> str:
    """Return the dimension's natural key column, which identifies its members in sales lines."""
    return list(DIMENSION_SCHEMAS[dimension])[1]
