"""People behind visits: a visit names its customer only by hand-typed email and phone."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.functions.components import connected_components

#: The front desk types this address for customers without one.
PLACEHOLDER_EMAIL = "walkin@example.com"
PHONE_DIGITS = 10


def email_key(email: Column | str) -> Column:
    """The email without outer spaces and in lower case; NULL if it names nobody."""
    key = F.translate(F.trim(email), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(~key.isin("", PLACEHOLDER_EMAIL), key)


def phone_key(phone: Column | str) -> Column:
    """The last ten digits, so that country codes and punctuation don't matter; NULL for fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))


def unify_customers(customers: DataFrame) -> DataFrame:
    """The person of every visit: ``person_id`` is the person's smallest visit id.

    Visits that share an email or a phone belong to one person, over any number
    of steps. Emails and phones are the nodes of the graph and visits that have
    both are its edges, so a key that many visits share is one node. Visits are
    counted per key before keys are joined to people.
    """
    email, phone = F.concat(F.lit("e"), email_key("email")), F.concat(F.lit("p"), phone_key("phone"))
    visits = customers.select(F.col("id").alias("visit_id"), email.alias("a"), phone.alias("b"))
    people = connected_components(visits.where("a is not null and b is not null").select("a", "b"))
    keyed = visits.select("visit_id", F.coalesce("a", "b").alias("node"))
    per_key = keyed.where("node is not null").groupBy("node").agg(F.min("visit_id").alias("first"), F.count("*").alias("visits"))
    per_key = per_key.join(people, "node", "left").withColumn("component", F.coalesce("component", "node"))
    totals = per_key.groupBy("component").agg(F.min("first").alias("person_id"), F.sum("visits").alias("person_visits"))
    of_key = per_key.select("node", "component").join(totals, "component").drop("component")
    known = keyed.join(of_key, "node").select("visit_id", "person_id", "person_visits")
    alone = keyed.where("node is null").select("visit_id", F.col("visit_id").alias("person_id"), F.lit(1).cast("long").alias("person_visits"))
    return known.unionByName(alone)
