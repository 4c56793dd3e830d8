"""Cleaning and summary statistics for the retail ledger, which has one row per invoice line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, hll_sketch_agg, xxhash64

from tillwise.functions.money import money_sum

LEDGER_SCHEMA = """
    invoice string, stock_code string, description string, quantity bigint,
    invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string"""
LEDGER_COLUMNS = (
    "invoice",
    "stock_code",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
)

# Maps the headers used by different versions of the ledger export to canonical column names.
LEDGER_HEADERS = {
    "Invoice": "invoice",
    "InvoiceNo": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "unit_price",
    "UnitPrice": "unit_price",
    "price": "unit_price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
}

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def ledger_column(header: str) -> str:
    """Return the canonical column name for a header from any version of the ledger export."""
    return LEDGER_HEADERS.get(header.strip(), header.strip())


def _is_valid_transaction() -> Column:
    return expr("customer_id IS NOT NULL AND unit_price > 0 AND NOT isnan(unit_price)")


def clean_transactions(ledger: DataFrame) -> DataFrame:
    """Filter to lines with a customer and a positive price, and add `is_return` and `line_revenue`.

    A return is an invoice that starts with a capital C. The ledger has no line ID, so identical lines
    count as separate sales and are not deduplicated. Quantities are not validated.
    """
    return ledger.filter(_is_valid_transaction()).selectExpr(
        *LEDGER_COLUMNS,
        "startswith(invoice, 'C') AS is_return",
        "quantity * unit_price AS line_revenue",
    )


def with_text_ids(df: DataFrame) -> DataFrame:
    """Cast `customer_id` to string for reporting. Apply this last, as numeric keys group faster."""
    return df.withColumn("customer_id", col("customer_id").cast("string"))


def transaction_summary(ledger: DataFrame) -> DataFrame:
    """Return one row with counts of invalid lines by reason and statistics for the valid lines."""
    per_customer = (
        ledger.withColumn("kept", _is_valid_transaction())
        .groupBy("customer_id")
        .agg(
            expr("count(*) AS lines"),
            expr("count_if(kept) AS kept"),
            expr("min(IF(kept, invoice_date, NULL)) AS first_seen"),
            expr("max(IF(kept, invoice_date, NULL)) AS last_seen"),
        )
    )
    return per_customer.selectExpr(
        "coalesce(sum(lines), 0) AS raw_lines",
        "coalesce(sum(IF(customer_id IS NULL, lines, 0)), 0) AS no_customer",
        "coalesce(sum(IF(customer_id IS NULL, 0, lines - kept)), 0) AS bad_price",
        "coalesce(sum(kept), 0) AS kept_lines",
        "count_if(kept > 0) AS customers",
        "date(min(first_seen)) AS first_date",
        "date(max(last_seen)) AS last_date",
    )


def approximate_monthly_summary(transactions: DataFrame) -> DataFrame:
    """Count lines and estimate distinct customers, invoices and products, per month and overall.

    Only fixed-size HyperLogLog sketches are shuffled. The `all` row merges the monthly sketches.
    """
    sketch_columns = {
        "customers": "customer_id",
        "invoices": "invoice",
        "products": "stock_code",
    }
    monthly_sketches = transactions.groupBy(
        expr("trunc(date(invoice_date), 'month') AS month")
    ).agg(
        count("*").alias("line_count"),
        *(
            hll_sketch_agg(xxhash64(column), _SKETCH_BITS).alias(name)
            for name, column in sketch_columns.items()
        ),
    )
    monthly_counts = monthly_sketches.selectExpr(
        "left(string(month), 7) AS period",
        "line_count",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in sketch_columns),
    )
    overall_counts = monthly_sketches.selectExpr(
        "'all' AS period",
        "coalesce(sum(line_count), 0) AS line_count",
        *(
            f"hll_sketch_estimate(hll_union_agg({name})) AS {name}"
            for name in sketch_columns
        ),
    )
    return monthly_counts.unionByName(overall_counts)


def lifetime_facts(transactions: DataFrame) -> DataFrame:
    """Aggregate first and last activity, line counts and revenue per customer. Supports streaming."""
    facts = transactions.groupBy("customer_id").agg(
        expr("min(invoice_date) AS first_seen"),
        expr("max(invoice_date) AS last_seen"),
        expr("max(IF(is_return, NULL, invoice_date)) AS last_purchase"),
        expr("count(*) AS line_count"),
        expr("count_if(is_return) AS return_lines"),
        money_sum(expr("IF(is_return, NULL, line_revenue)")).alias("purchase_revenue"),
    )
    return with_text_ids(facts)
