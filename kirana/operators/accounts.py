"""Merge buyer accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.operators.linking import connected


NAME_CLUE = ["first_name", "last_name", "city"]


def account_owners(buyers: DataFrame) -> DataFrame:
    """Which buyer each account (customer_id) belongs to: the lowest id among
    accounts with the same email (owner_id), apart from case and outer
    spaces. Accounts without an email belong to themselves."""
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    accounts = buyers.withColumn("email", email)
    owners = (accounts.where("email is not null").groupBy("email")
              .agg(F.min("customer_id").alias("owner_id")))
    return (accounts.join(owners, "email", "left")
            .select("customer_id", F.coalesce("owner_id", "customer_id").alias("owner_id"),
                    "email", "join_date", "is_premium"))


def one_row_per_person(buyers: DataFrame) -> DataFrame:
    """Buyers with one row per person, as ``account_owners`` tells them apart.

    A person has the lowest customer_id of their accounts, the email without
    case and outer spaces, the earliest join_date, is_premium if any account is,
    and all else from the account with that customer_id.
    """
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    merged = {"email", "join_date", "is_premium"}
    people = buyers.withColumn("email", email).groupBy("email", F.when(email.isNull(), F.col("customer_id")).alias("alone")).agg(
        F.min_by(F.struct(*[c for c in buyers.columns if c not in merged]), "customer_id").alias("first"),
        F.min("join_date").alias("join_date"), F.max("is_premium").alias("is_premium"))
    return people.select("first.*", *merged).select(*buyers.columns)


def moved_orders(orders: DataFrame, owners: DataFrame) -> DataFrame:
    """Orders with the owner's id in place of a merged account's. Only merged
    accounts take part in the join."""
    merged = owners.where("customer_id != owner_id").select("customer_id", "owner_id")
    return (orders.join(merged, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("owner_id", "customer_id")).select(*orders.columns))


def merged_buyers(owners: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person, with the number of distinct orders of all their
    accounts. ``orders`` has the owners' ids (``moved_orders``)."""
    people = owners.groupBy(F.col("owner_id").alias("customer_id")).agg(
        F.count("*").alias("accounts"), F.first("email", ignorenulls=True).alias("email"),
        F.min("join_date").alias("join_date"), F.max("is_premium").alias("is_premium"))
    placed = orders.groupBy("customer_id").agg(F.count_distinct("order_id").alias("orders"))
    return people.join(placed, "customer_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))


def _said(column: str) -> Column:
    """A text without outer spaces and case; null if nothing is left."""
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def linked_accounts(buyers: DataFrame) -> DataFrame:
    """The person behind each account: customer_id, person_id (the lowest
    customer_id among the person's accounts) and accounts (their number).

    Accounts with the same email, or the same first name, last name and city,
    are one person's, and so are accounts that a chain of such links connects.
    An account is tied to the first one with the same clue, not to all of
    them, so a clue that many accounts share costs one link each.
    """
    told = buyers.select("customer_id", _said("email").alias("email"), *[_said(c).alias(c) for c in NAME_CLUE])
    links = None
    for clue in (["email"], NAME_CLUE):
        known = told.select("customer_id", *clue).dropna()
        first = known.groupBy(*clue).agg(F.min("customer_id").alias("b"))
        tied = known.join(first, clue).select(F.col("customer_id").alias("a"), "b")
        links = tied if links is None else links.unionAll(tied)
    people = buyers.select("customer_id").join(connected(links), F.col("customer_id") == F.col("id"), "left").select(
        "customer_id", F.coalesce("first_id", "customer_id").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "accounts")
