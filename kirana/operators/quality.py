"""Integrity rules of the order store, as audits and as a validated load.

Parquet tables do not enforce keys, NOT NULL, CHECK or references, so the
store's declared rules are evaluated as DataFrame jobs:

* ``audit`` lists every violation as (table_name, rule, key_value);
* ``validated_load`` keeps the rows that satisfy every rule and returns the
  rejected rows with the rules they break;
* ``sanity_checks`` gives the post-load row counts, orphan lines and orders
  whose recorded total differs from their lines.

Row-level rules (required columns, checks, lengths) are one projection.
Key rules count the rows of each key, and references are joins
against the parent's keys, so every rule is a shuffle on one key
and nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.money import line_net
from kirana.sources.tables import STORE_SCHEMAS

ORDER_STATUSES = ["Pending", "Shipped", "Delivered", "Cancelled"]


@dataclass(frozen=True)
class TableRules:
    """Declared rules of one store table."""
    name: str
    key: str
    columns: list[str]
    required: list[str]
    checks: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    unique: list[str] = field(default_factory=list)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)


BUYER_RULES = TableRules(
    name="buyers", key="customer_id",
    columns=["customer_id", "first_name", "last_name", "email", "city", "state",
             "join_date", "is_premium"],
    required=["customer_id", "first_name", "last_name", "email", "city", "state",
              "join_date"],
    lengths={"first_name": 50, "last_name": 50, "email": 100, "city": 50, "state": 50},
    unique=["email"])

PRODUCT_RULES = TableRules(
    name="products", key="product_id",
    columns=["product_id", "product_name", "category", "brand", "unit_price", "stock_qty"],
    required=["product_id", "product_name", "category", "brand", "unit_price", "stock_qty"],
    checks={"unit_price": lambda c: c > 0, "stock_qty": lambda c: c >= 0},
    lengths={"product_name": 100, "category": 50, "brand": 50})

ORDER_RULES = TableRules(
    name="order_headers", key="order_id",
    columns=["order_id", "customer_id", "order_date", "status", "total_amount"],
    required=["order_id", "customer_id", "order_date", "status", "total_amount"],
    checks={"total_amount": lambda c: c >= 0,
            "status": lambda c: c.isin(ORDER_STATUSES)},
    lengths={"status": 20},
    references={"customer_id": ("buyers", "customer_id")})

LINE_RULES = TableRules(
    name="order_lines", key="item_id",
    columns=["item_id", "order_id", "product_id", "quantity", "unit_price", "discount_pct"],
    required=["item_id", "order_id", "product_id", "quantity", "unit_price"],
    checks={"quantity": lambda c: c > 0, "unit_price": lambda c: c > 0,
            "discount_pct": lambda c: c.between(0, 100)},
    references={"order_id": ("order_headers", "order_id"),
                "product_id": ("products", "product_id")})

STORE_RULES = [BUYER_RULES, PRODUCT_RULES, ORDER_RULES, LINE_RULES]


def row_rule_failures(rules: TableRules) -> Column:
    """Array of the row-level rules a row breaks (required, check, length).

    A check on a null value passes, as a SQL CHECK constraint does.
    """
    failures = [F.when(F.col(c).isNull(), F.lit(f"required:{c}")) for c in rules.required]
    failures += [F.when(F.coalesce(~test(F.col(c)), F.lit(False)), F.lit(f"check:{c}"))
                 for c, test in rules.checks.items()]
    failures += [F.when(F.length(c) > n, F.lit(f"length:{c}")) for c, n in rules.lengths.items()]
    return F.filter(F.array(*failures), lambda r: r.isNotNull())


def _present(parent: DataFrame, parent_key: str, column: str, name: str) -> DataFrame:
    """Distinct parent keys renamed to ``column`` with a flag ``name``."""
    return (parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
            .distinct().withColumn(name, F.lit(True)))


def with_rule_failures(df: DataFrame, rules: TableRules,
                       parents: dict[str, DataFrame], distinct: bool = False) -> DataFrame:
    """``df`` plus ``_rules``: every rule each row breaks.

    ``parents`` maps a parent table name to the rows a reference must hit.
    With ``distinct``, exact repeated rows collapse to one first.

    Whole rows are shuffled once, by key, and once more for each other unique
    column. For a reference only the key and the referring column go to the
    parent, and only those that find none come back to their row.
    """
    key = F.col(rules.key)
    # rows without a key stand under a number made of their values, so that a join finds them as well
    number = F.pmod(F.xxhash64(*df.columns), F.lit(2**31 - 1)).cast(df.schema[rules.key].dataType)
    place = F.coalesce(key, number)
    keyed = df.withColumn("_keyless", key.isNull()).withColumn(rules.key, place)
    out = keyed.repartition(rules.key)
    if distinct:
        row = [rules.key, "_keyless", *[c for c in df.columns if c != rules.key]]
        out = (out.withColumn("_copy", F.row_number().over(Window.partitionBy(*row).orderBy(rules.key)))
               .where("_copy = 1").drop("_copy"))
    same_key = F.count(F.lit(1)).over(Window.partitionBy(rules.key, "_keyless"))
    out = out.withColumn("_pk", ~F.col("_keyless") & (same_key > 1))
    broken = [F.when(F.col("_pk"), F.lit("primary_key"))]
    lost = []
    for i, (column, (parent, parent_key)) in enumerate(rules.references.items()):
        there = parents[parent].select(F.col(parent_key).alias(column))
        missing = (keyed.select(rules.key, column).where(F.col(column).isNotNull()).join(there, column, "left_anti")
                   .groupBy(rules.key).agg(F.collect_set(column).alias(f"_fk{i}")))
        # joined by key alone and without sorting, so that the rows stay where and as they are
        out = out.join(missing.hint("shuffle_hash"), rules.key, "left")
        lost.append(F.when(F.array_contains(f"_fk{i}", F.col(column)), F.lit(f"foreign_key:{column}")))
    for i, column in enumerate(rules.unique):
        # rows without a value are no group; their keys spread them
        group = Window.partitionBy(column, F.when(F.col(column).isNull(), F.col(rules.key)))
        out = out.withColumn(f"_uq{i}", F.col(column).isNotNull() & (F.count(F.lit(1)).over(group) > 1))
        broken.append(F.when(F.col(f"_uq{i}"), F.lit(f"unique:{column}")))
    out = out.withColumn(rules.key, F.when(~F.col("_keyless"), F.col(rules.key)))
    across = F.filter(F.array(*broken, *lost), lambda r: r.isNotNull())
    return out.select(*df.columns, F.concat(row_rule_failures(rules), across).alias("_rules"))


def audit(tables: dict[str, DataFrame], rules: list[TableRules] = STORE_RULES) -> DataFrame:
    """Every violation of the declared rules on the tables as given.

    One row per distinct (table_name, rule, key_value); key_value is the
    row's key column.
    """
    parts = []
    for r in rules:
        checked = with_rule_failures(tables[r.name], r, tables)
        parts.append(checked.select(F.lit(r.name).alias("table_name"),
                                    F.explode("_rules").alias("rule"),
                                    F.col(r.key).cast("bigint").alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def checked_rows(df: DataFrame, rules: TableRules,
                 parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``df`` in the table's declared types, with ``_rules``,
    the rules each one breaks, and ``given``, the row as it came if it breaks any.

    A value that doesn't fit its column's type breaks the rule ``type`` and
    becomes null. Exact repeated rows collapse to one first; a key that still
    repeats rejects all of its rows. References are checked against
    ``parents``, which should hold the parents' kept rows. A row is kept when
    ``_rules`` is empty.
    """
    raw = df.select(*rules.columns)
    declared = {f.name: f.dataType for f in STORE_SCHEMAS[rules.name].fields}
    # a value of another type goes along as it came; the others would be there twice
    cast = [c for c in rules.columns if raw.schema[c].dataType != declared[c]]
    typed = raw.select(*[F.col(c).try_cast(t).alias(c) for c, t in declared.items()],
                       *[F.col(c).alias(f"_given_{c}") for c in cast])
    wrong = F.filter(F.array(*[F.when(F.col(f"_given_{c}").isNotNull() & F.col(c).isNull(), F.lit(f"type:{c}")) for c in cast])
                     .cast("array<string>"), lambda r: r.isNotNull())
    # a value that doesn't fit is there, so it doesn't count as missing
    there = F.transform(wrong, lambda r: F.replace(r, F.lit("type:"), F.lit("required:")))
    checked = with_rule_failures(typed, rules, parents, distinct=True).withColumn(
        "_rules", F.concat(wrong, F.array_except("_rules", there)))
    given = F.struct(*[F.col(f"_given_{c}" if c in cast else c).alias(c) for c in rules.columns])
    return checked.select(F.when(F.size("_rules") > 0, given).alias("given"), *declared, "_rules")


def row_counts(tables: dict[str, DataFrame], prefix: str = "rows:") -> DataFrame:
    """(check, value) with the row count of each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("value"))
             .select(F.lit(f"{prefix}{name}").alias("check"), "value")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_items(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order or product does not exist; each line counted once.

    The two existence tests are joined as flags and combined with OR, so a
    line missing both parents is not counted twice.
    """
    flagged = (lines.select("order_id", "product_id")
               .join(_present(orders, "order_id", "order_id", "_o"), "order_id", "left")
               .join(_present(products, "product_id", "product_id", "_p"), "product_id", "left"))
    return flagged.agg(F.count(F.when(F.col("_o").isNull() | F.col("_p").isNull(), 1))
                       .alias("value")).select(F.lit("orphan_items").alias("check"), "value")


def total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with lines where a header's total differs from the line total.

    The line total is the sum of net line amounts of the order (each line
    once), rounded half away from zero to cents; nulls drop out of the sum.
    """
    per_order = (lines.groupBy("order_id")
                 .agg(F.round(F.sum(line_net("quantity", "unit_price", "discount_pct")), 2)
                      .alias("_calc")))
    headers = orders.select("order_id", "total_amount").distinct()
    differing = (headers.join(per_order, "order_id", "inner")
                 .where(F.col("total_amount") != F.col("_calc")))
    return differing.agg(F.count_distinct("order_id").alias("value")).select(
        F.lit("total_mismatches").alias("check"), "value")


def sanity_checks(buyers: DataFrame, products: DataFrame, orders: DataFrame,
                  lines: DataFrame) -> DataFrame:
    """Row counts, orphan lines and total mismatches as (check, value)."""
    counts = row_counts({"buyers": buyers, "products": products,
                         "order_headers": orders, "order_lines": lines})
    return (counts.unionByName(orphan_items(lines, orders, products))
            .unionByName(total_mismatches(orders, lines))
            .select("check", F.col("value").cast("bigint")))
