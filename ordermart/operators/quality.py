"""Data-quality checks on the raw tables: validation with quarantine reasons,
unmatched status codes, referential integrity and column profiles.

Checks against another table use joins on distinct parent keys, so repeated
parent rows never change a verdict, and child rows are counted with partial
aggregation before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.parsing import (
    latest_sql,
    order_instant,
    order_instant_sql,
    parse_number,
    parse_number_sql,
    status_code,
    status_code_sql,
)
from ordermart.operators.current_state import latest_order_state
from ordermart.operators.common import left_join_dimension


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose check is not true, else NULL."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def _with_verdict(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    reason = _first_failure(rules)
    return df.withColumn("reason", reason).withColumn("is_valid", F.col("reason").isNull())


def _has_key(df: DataFrame, parents: DataFrame, key: str, flag: str,
             salt_from: str | None = None) -> DataFrame:
    """Add a boolean column: some parent row has the child's non-NULL key.

    With ``salt_from``, a row id of the child, keys that hold many rows are
    spread over many tasks.
    """
    keys = parents.select(F.col(key).alias("_pk")).distinct().withColumn(flag, F.lit(True))
    joined = left_join_dimension(df, keys, key, "_pk", salt_from) if salt_from else \
        df.join(keys, df[key] == keys["_pk"], "left")
    return (joined.drop("_pk")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _code_in_lookup(df: DataFrame, lookup: DataFrame, id_col: str, flag: str) -> DataFrame:
    """Add a boolean column: the status code equals a lookup id read as an integer."""
    ids = (lookup.select(status_code(id_col).alias("_lk_code")).where("_lk_code IS NOT NULL")
           .distinct().withColumn(flag, F.lit(True)))
    joined = df.withColumn("_code", status_code("status"))
    joined = joined.join(ids, joined["_code"] == ids["_lk_code"], "left")
    return joined.drop("_code", "_lk_code").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def check_order_header(order_header: DataFrame, order_status_lookup: DataFrame) -> DataFrame:
    """Every order row with is_valid and the first failed rule as reason.

    Rules in order: status (a code that is a lookup id), order_date (a
    parseable instant), order_amount (a number of at least 0), currency (three
    letters A-Z after trimming and upper-casing).
    """
    df = _code_in_lookup(order_header, order_status_lookup, "order_status_lookup_id", "_st_ok")
    amount = parse_number("order_amount")
    rules = [
        ("status", F.col("_st_ok")),
        ("order_date", order_instant("order_date").isNotNull()),
        ("order_amount", amount >= 0),
        ("currency", F.upper(F.trim("currency")).rlike("^[A-Z]{3}$")),
    ]
    return _with_verdict(df, rules).drop("_st_ok")


def check_order_items(order_item: DataFrame, order_header: DataFrame, product: DataFrame,
                      order_item_status_lookup: DataFrame) -> DataFrame:
    """Every item row with is_valid and the first failed rule as reason.

    Rules in order: order_id (some order row has it), product_id (not NULL and
    some product row has it), quantity (a whole number of at least 1), status
    (a code that is an item lookup id).
    """
    df = _has_key(order_item, order_header, "order_id", "_order_ok")
    df = _has_key(df, product, "product_id", "_product_ok", salt_from="order_item_id")
    df = _code_in_lookup(df, order_item_status_lookup, "order_item_status_lookup_id", "_st_ok")
    q = parse_number("quantity")
    rules = [
        ("order_id", F.col("_order_ok")),
        ("product_id", F.col("_product_ok")),
        ("quantity", (q >= 1) & (q % 1 == 0)),
        ("status", F.col("_st_ok")),
    ]
    return _with_verdict(df, rules).drop("_order_ok", "_product_ok", "_st_ok")


def check_payments(payment: DataFrame, order_header: DataFrame,
                   payment_method: DataFrame) -> DataFrame:
    """Every payment with is_valid and the first failed rule as reason.

    Rules in order: order_id (some order row has it), payment_method_id (some
    method row has it), amount (a number above 0), success ('true' or 'false'
    ignoring case and surrounding spaces).
    """
    df = _has_key(payment, order_header, "order_id", "_order_ok")
    df = _has_key(df, payment_method, "payment_method_id", "_pm_ok")
    rules = [
        ("order_id", F.col("_order_ok")),
        ("payment_method_id", F.col("_pm_ok")),
        ("amount", parse_number("amount") > 0),
        ("success", F.lower(F.trim("success")).isin("true", "false")),
    ]
    return _with_verdict(df, rules).drop("_order_ok", "_pm_ok")


def unknown_status_codes(order_header: DataFrame, order_item: DataFrame,
                         order_status_lookup: DataFrame,
                         order_item_status_lookup: DataFrame) -> DataFrame:
    """Status texts (NULL included) that equal no lookup id exactly, with row counts.

    Rows are counted per text first, so the anti-join sees one row per
    distinct text.
    """
    def report(source: str, df: DataFrame, lookup: DataFrame, id_col: str) -> DataFrame:
        counts = df.groupBy("status").agg(F.count(F.lit(1)).alias("row_count"))
        ids = lookup.select(F.col(id_col).alias("_id")).distinct()
        return (counts.join(ids, counts["status"] == ids["_id"], "left_anti")
                .select(F.lit(source).alias("source"), "status", "row_count"))

    return report("order_header", order_header, order_status_lookup, "order_status_lookup_id") \
        .unionByName(report("order_item", order_item, order_item_status_lookup,
                            "order_item_status_lookup_id"))


# (relation name, child table, column, parent table); the parent matches on its
# column of the same name.
FOREIGN_KEYS = [
    ("order_item.order_id->order_header", "order_item", "order_id", "order_header"),
    ("order_item.product_id->product", "order_item", "product_id", "product"),
    ("payment.order_id->order_header", "payment", "order_id", "order_header"),
    ("payment.payment_method_id->payment_method", "payment", "payment_method_id", "payment_method"),
    ("payment_method.customer_id->customer_account", "payment_method", "customer_id",
     "customer_account"),
    ("customer_address.customer_id->customer_account", "customer_address", "customer_id",
     "customer_account"),
    ("order_header.customer_id->customer_account", "order_header", "customer_id",
     "customer_account"),
]


def referential_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """child_rows, null_keys and orphan_rows for every foreign key.

    Child keys are first counted per value, then joined once to the parent's
    distinct keys.
    """
    parts = []
    for relation, child, col, parent in FOREIGN_KEYS:
        counts = tables[child].groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        keys = tables[parent].select(F.col(col).alias("_pk")).distinct()
        j = counts.join(keys, counts[col] == keys["_pk"], "left")
        parts.append(j.groupBy().agg(
            F.sum("_n").alias("child_rows"),
            F.sum(F.when(F.col(col).isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
            F.sum(F.when(F.col(col).isNotNull() & F.col("_pk").isNull(), F.col("_n"))
                  .otherwise(0)).alias("orphan_rows"),
        ).select(F.lit(relation).alias("relation"),
                 F.coalesce("child_rows", F.lit(0)).cast("bigint").alias("child_rows"),
                 F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
                 F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """row_count, null_count and exact distinct_count for every column.

    Each table is profiled in one aggregate; the results are unpivoted into one
    row per column.
    """
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count(F.col(c)).alias(f"_nn{i}"))
            aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
        wide = df.agg(*aggs)
        entries = [
            F.struct(F.lit(c).alias("column_name"),
                     (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                     F.col(f"_d{i}").alias("distinct_count"))
            for i, c in enumerate(df.columns)
        ]
        parts.append(
            wide.select(F.col("_rows").alias("row_count"),
                        F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(name).alias("table_name"), F.col("e.column_name").alias("column_name"),
                    "row_count", F.col("e.null_count").alias("null_count"),
                    F.col("e.distinct_count").alias("distinct_count"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_payments(payment: DataFrame, order_header: DataFrame) -> DataFrame:
    """Payments whose order_id matches no order row."""
    orders = order_header.select("order_id").distinct()
    return payment.join(orders, "order_id", "left_anti").select(
        "payment_id", "order_id", "amount", "success")


def orders_without_items(order_header: DataFrame, order_item: DataFrame) -> DataFrame:
    """Orders with no item row at all, with status and date of their current row."""
    current = latest_order_state(order_header.select("order_id", "status", "order_date",
                                                     "updated_at"))
    items = order_item.select("order_id").distinct()
    return current.join(items, "order_id", "left_anti").select("order_id", "status", "order_date")


# Reference SQL for DuckDB, used by the tests.

_OSL_CODES = f"(SELECT {status_code_sql('order_status_lookup_id')} FROM order_status_lookup)"
_OISL_CODES = f"(SELECT {status_code_sql('order_item_status_lookup_id')} FROM order_item_status_lookup)"

VALIDATE_ORDER_HEADER_SQL = f"""
SELECT order_id, updated_at, reason IS NULL AS is_valid, reason FROM (
  SELECT order_id, updated_at, CASE
    WHEN NOT coalesce({status_code_sql('status')} IN {_OSL_CODES}, false) THEN 'status'
    WHEN {order_instant_sql('order_date')} IS NULL THEN 'order_date'
    WHEN NOT coalesce({parse_number_sql('order_amount')} >= 0, false) THEN 'order_amount'
    WHEN NOT coalesce(regexp_full_match(upper(trim(currency)), '[A-Z]{{3}}'), false) THEN 'currency'
  END AS reason
  FROM order_header)
"""

VALIDATE_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, updated_at, reason IS NULL AS is_valid, reason FROM (
  SELECT order_item_id, updated_at, CASE
    WHEN NOT EXISTS (SELECT 1 FROM order_header o WHERE o.order_id = i.order_id) THEN 'order_id'
    WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = i.product_id) THEN 'product_id'
    WHEN NOT coalesce({parse_number_sql('quantity')} >= 1
                      AND {parse_number_sql('quantity')} = floor({parse_number_sql('quantity')}),
                      false) THEN 'quantity'
    WHEN NOT coalesce({status_code_sql('status')} IN {_OISL_CODES}, false) THEN 'status'
  END AS reason
  FROM order_item i)
"""

VALIDATE_PAYMENTS_SQL = f"""
SELECT payment_id, reason IS NULL AS is_valid, reason FROM (
  SELECT payment_id, CASE
    WHEN NOT EXISTS (SELECT 1 FROM order_header o WHERE o.order_id = p.order_id) THEN 'order_id'
    WHEN NOT EXISTS (SELECT 1 FROM payment_method m
                     WHERE m.payment_method_id = p.payment_method_id) THEN 'payment_method_id'
    WHEN NOT coalesce({parse_number_sql('amount')} > 0, false) THEN 'amount'
    WHEN NOT coalesce(lower(trim(success)) IN ('true', 'false'), false) THEN 'success'
  END AS reason
  FROM payment p)
"""

UNKNOWN_STATUS_CODES_SQL = """
SELECT 'order_header' AS source, status, CAST(count(*) AS BIGINT) AS row_count FROM order_header
WHERE NOT EXISTS (SELECT 1 FROM order_status_lookup l WHERE l.order_status_lookup_id = status)
GROUP BY status
UNION ALL
SELECT 'order_item', status, CAST(count(*) AS BIGINT) FROM order_item
WHERE NOT EXISTS (SELECT 1 FROM order_item_status_lookup l
                  WHERE l.order_item_status_lookup_id = status)
GROUP BY status
"""

REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"SELECT '{rel}' AS relation, CAST(count(*) AS BIGINT) AS child_rows, "
    f"CAST(count(*) FILTER (WHERE c.{col} IS NULL) AS BIGINT) AS null_keys, "
    f"CAST(count(*) FILTER (WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{col} = c.{col})) AS BIGINT) AS orphan_rows "
    f"FROM {child} c"
    for rel, child, col, parent in FOREIGN_KEYS
)

# Columns of the raw tables, for the profile's reference query.
RAW_COLUMNS = {
    "order_status_lookup": ["order_status_lookup_id", "order_status"],
    "order_item_status_lookup": ["order_item_status_lookup_id", "order_item_status"],
    "order_header": ["order_id", "customer_id", "status", "order_date", "order_amount",
                     "currency", "updated_at"],
    "order_item": ["order_item_id", "order_id", "product_id", "quantity", "status", "updated_at"],
    "product": ["product_id", "product_name", "category", "list_price", "updated_at"],
    "payment": ["payment_id", "payment_method_id", "order_id", "amount", "success"],
    "payment_method": ["payment_method_id", "customer_id", "payment_method", "is_default",
                       "is_active"],
    "customer_account": ["customer_id", "first_name", "last_name", "email", "phone",
                         "created_at", "updated_at"],
    "customer_address": ["address_id", "customer_id", "street", "city", "postal_code",
                         "country_code", "is_primary"],
}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM {t}"
    for t, cols in RAW_COLUMNS.items() for c in cols
)

ORPHAN_PAYMENTS_SQL = """
SELECT payment_id, order_id, amount, success FROM payment p
WHERE NOT EXISTS (SELECT 1 FROM order_header o WHERE o.order_id = p.order_id)
"""

ORDERS_WITHOUT_ITEMS_SQL = f"""
SELECT order_id, status, order_date FROM {latest_sql('order_header', 'order_id')} o
WHERE NOT EXISTS (SELECT 1 FROM order_item i WHERE i.order_id = o.order_id)
"""
