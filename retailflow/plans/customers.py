"""Insert and upsert customers from submitted forms.

Folder arguments work as in `retailflow.plans.order_desk`. Emails are compared ignoring case,
accents and trailing spaces; their format is not validated. Later requests may reference a customer
by the `seq` of any accepted form, as described in `retailflow.plans.links`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from retailflow.operators.customers import evaluate_forms, build_customer_upserts
from retailflow.operators.requests import ADD_CUSTOMER, SAVE_CUSTOMER, is_accepted
from retailflow.plans.bookkeeping import RequestBatch
from retailflow.plans.links import build_customer_link_write
from retailflow.sources.scratch import materialize
from retailflow.sources.store import Append, Merge, Write


def append_customers(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Insert new customers with generated ids and return the outcome of every form.

    A form is rejected if a required value is missing, a value is too long or the email is in use.
    """
    batch = RequestBatch.open(spark, folder, store_folder, ADD_CUSTOMER)
    validated = _validate_form_batch(batch)
    new_customers = validated.filter(is_accepted()).selectExpr(
        "saved_id AS customer_id",
        "person.*",
        "requested_at AS created_at",
        "NULL AS updated_at",
    )
    metadata_writes = [
        build_customer_link_write(validated),
        *batch.journal_writes(validated),
    ]
    batch.store.publish([Append("customers", new_customers), *metadata_writes])
    return validated.select(
        "seq",
        "outcome",
        "person.email",
        col("saved_id").alias("customer_id"),
        when(is_accepted(), col("requested_at")).alias("created_at"),
    )


def upsert_customers(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Upsert saved forms into `customers` by email and return the full updated table.

    An insert sets `created_at`. An update sets `updated_at`, but only if a value changes.
    """
    batch = RequestBatch.open(spark, folder, store_folder, SAVE_CUSTOMER)
    return batch.store.publish(build_form_writes(batch)).read("customers")


def build_form_writes(batch: RequestBatch) -> list[Write]:
    """Build the customer, link and journal writes for a batch of add or save forms."""
    validated = _validate_form_batch(batch)
    customer_write = Merge(
        "customers", build_customer_upserts(validated, batch.store.read("customers"))
    )
    return [
        customer_write,
        build_customer_link_write(validated),
        *batch.journal_writes(validated),
    ]


def _validate_form_batch(batch: RequestBatch) -> DataFrame:
    forms = batch.unhandled("requested_at", "person")
    last_id = batch.store.last_ids("customers")["customers"]
    return materialize(evaluate_forms(forms, batch.store.read("customers"), last_id))
