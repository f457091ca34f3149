"""Secondary order source: CSV exports of a wholesaler's invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftgate.functions.casts import parse_slashed_timestamp
from siftgate.functions.sql import is_blank, aliased
from siftgate.schemas import BRONZE_LINEAGE, MALFORMED_LINE, SOURCE_PATH
from siftgate.sources.landing import build_lineage_columns, read_lines_after_header

SOURCE_SYSTEM = "wholesale_invoices"

INVOICE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_no",
    "country",
)
INVOICE_HEADER = ",".join(INVOICE_COLUMNS)

# Matches a field and its trailing comma. Quoted fields may contain commas and escaped (doubled) quotes.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"(?=,)|[^,]*+),'


def read_invoice_files(
    spark: SparkSession, folder: str, source_system: str = SOURCE_SYSTEM
) -> DataFrame:
    """Read the `*.csv` deliveries in a folder as Bronze rows with eight string columns plus lineage.

    Each file's header and any blank lines are skipped. Every other line produces one row. A line with the wrong field
    count cannot be mapped to columns, so only its raw text is kept, in MALFORMED_LINE. Spark's CSV reader is not
    used because it drops some of these lines and fails on others.
    """
    num_columns = len(INVOICE_COLUMNS)
    quote_aware_split = (
        f"regexp_extract_all(line_text || ',', r'{_CSV_FIELD_PATTERN}', 1)"
    )
    cells = f"""if(contains(line_text, '"'), {quote_aware_split}, split(line_text, ',', {num_columns + 1}))"""
    is_well_formed = f"size(cells) = {num_columns}"
    fields = {
        name: f"if({is_well_formed}, {_unquote_field(f'cells[{i}]')}, NULL)"
        for i, name in enumerate(INVOICE_COLUMNS)
    }
    fields[MALFORMED_LINE] = f"if({is_well_formed}, NULL, line_text)"
    return (
        read_lines_after_header(spark, folder, "csv")
        .filter(f"NOT {is_blank('line_text')}")
        .select("*", *aliased(cells=cells))
        .select(
            *aliased(**fields),
            *build_lineage_columns("file_name", source_system),
            SOURCE_PATH,
        )
    )


def convert_invoices_to_orders(invoices: DataFrame) -> DataFrame:
    """Convert invoice lines to raw order events for validation. This source has no discounts or statuses."""
    return invoices.select(
        *aliased(
            order_id="concat(invoice_no, '/', stock_code)",
            customer_id="customer_no",
            order_ts=parse_slashed_timestamp("invoice_date"),
            region="country",
            product_id="stock_code",
        ),
        "quantity",
        "unit_price",
        *BRONZE_LINEAGE,
    )


def _unquote_field(cell: str) -> str:
    """Return a SQL expression that unquotes a CSV field, mapping empty fields to null."""
    unquoted = f"""replace(substr({cell}, 2, length({cell}) - 2), '""', '"')"""
    return f"""CASE WHEN {cell} IN ('', '""') THEN NULL WHEN {cell} LIKE '"%"' THEN {unquoted} ELSE {cell} END"""
