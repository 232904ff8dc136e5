"""CSV export of the star schema: one folder per table, comma separated, with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame

STAR_TABLES = (
    "dim_customers", "dim_payments", "dim_products", "dim_stores", "dim_deliveries", "dim_employees_scd",
    "dim_time_day", "fct_sales_dd",
)


def export_star_csv(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each table to ``out_dir/<table>`` as CSV.

    Values are written as text with '"' quoting; leading and trailing blanks are
    kept, so reading a folder back with its header gives the rows again.
    """
    for name, df in tables.items():
        (
            df.write.mode("overwrite")
            .option("header", True)
            .option("sep", ",")
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{out_dir.rstrip('/')}/{name}")
        )
