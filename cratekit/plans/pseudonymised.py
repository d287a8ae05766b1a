"""Orders for analysts, without the names of contacts and sales owners."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratekit.functions.owners import comma_space_list, space_trim
from cratekit.functions.pseudonyms import pseudonyms
from cratekit.plans.orders import current_orders, with_contacts, with_order_date
from cratekit.sources.tables import crate_orders

SECRET_SETTING = "spark.cratekit.pseudonymSecret"


def pseudonymised_orders(orders: DataFrame, secret: str) -> DataFrame:
    """Current orders with a pseudonym for the first contact and for each listed owner.

    A contact is the pair of both names, and has no pseudonym if either is
    missing. The same secret gives the same pseudonyms in every run.
    """
    current = current_orders(orders, ["date", "company_id", "crate_type", "contact_data", "salesowners"])
    known = with_contacts(with_order_date(current))
    # The length of the first name keeps pairs apart that read the same when joined.
    pair = F.concat(F.length("contact_name").cast("string"), F.lit(":"), "contact_name", "contact_surname")
    owners = F.transform(comma_space_list(F.col("salesowners")), space_trim)
    return known.select(
        "order_id",
        "order_date",
        "company_id",
        "crate_type",
        "city",
        F.get(pseudonyms(F.when(pair.isNotNull(), F.array(pair)), secret, "contact"), F.lit(0)).alias("contact"),
        pseudonyms(owners, secret, "owner").alias("owners"),
    )


def pseudonymised_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses the secret in the setting ``spark.cratekit.pseudonymSecret``.

    Without one, a secret is drawn for this run and forgotten, so that its
    pseudonyms cannot be linked to names or to those of another run.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return pseudonymised_orders(crate_orders(spark, tables_dir), secret)
