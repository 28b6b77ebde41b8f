"""Match customer forms to customers by email and build the resulting customer upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from retailflow.functions.text import text_key
from retailflow.operators.joins import lookup_join, union_by_name
from retailflow.operators.requests import (
    ACCEPTED,
    ADD_CUSTOMER,
    FORM_KINDS,
    MISSING_VALUE,
    is_accepted,
    is_missing_argument,
    is_kind,
)
from retailflow.operators.running import previous_non_null, with_new_ids, with_running
from retailflow.schema import SHOP_TABLES
from retailflow.sources.scratch import materialize

_DETAIL_COLUMNS = ["first_name", "last_name", "phone", "address"]


def evaluate_forms(forms: DataFrame, customers: DataFrame, last_id: int) -> DataFrame:
    """Add `outcome`, the customer's `saved_id` and the `inserts` flag to customer forms.

    A form matches the lowest customer id with the same email. The first valid form for a new
    email inserts a customer. After that, save_customer updates the customer and add_customer is
    rejected.
    """
    valid_forms = get_valid_forms(forms)
    return evaluate_matched_forms(
        forms,
        match_forms(valid_forms, find_customers_by_email(customers, valid_forms)),
        last_id,
    )


def get_valid_forms(forms: DataFrame) -> DataFrame:
    """Return `seq`, `kind` and normalized `email` of forms that pass null and length checks."""
    valid_forms = forms.filter(_form_validation_error().isNull())
    return valid_forms.select("seq", "kind", text_key("person.email").alias("email"))


def find_customers_by_email(customers: DataFrame, valid_forms: DataFrame) -> DataFrame:
    """Return `customer_id` and normalized `email` of customers whose email is on a valid form."""
    customer_emails = customers.select("customer_id", text_key("email").alias("email"))
    return lookup_join(
        customer_emails, valid_forms.select("email").distinct(), "email", "left_semi"
    )


def match_forms(valid_forms: DataFrame, customer_emails: DataFrame) -> DataFrame:
    """Match each form to an existing customer (`stored_id`) or a new one (`inserting_seq`)."""
    stored_id = F.min("customer_id")
    inserting_seq = when(stored_id.isNull(), F.min("seq"))
    emails = union_by_name([valid_forms, customer_emails]).groupBy("email")
    emails = emails.agg(
        stored_id.alias("stored_id"), inserting_seq.alias("inserting_seq")
    )
    return lookup_join(valid_forms, emails, "email", "inner").drop("email")


def evaluate_matched_forms(
    forms: DataFrame, matches: DataFrame, last_id: int
) -> DataFrame:
    """Evaluate forms like `evaluate_forms`, using `matches` in the format of `match_forms`."""
    matches = matches.select("seq", "stored_id", "inserting_seq")
    matched_forms = materialize(
        forms.withColumn("fault", _form_validation_error()).join(matches, "seq", "left")
    )
    is_insert = expr("stored_id IS NULL AND seq <=> inserting_seq")
    new_ids = with_new_ids(
        matched_forms.filter(is_insert).select("inserting_seq"),
        ["inserting_seq"],
        {"new_id": (last_id, lit(True))},
    )
    duplicate_error = when(is_kind(ADD_CUSTOMER) & ~is_insert, "duplicate_email")
    outcome = coalesce("fault", duplicate_error, lit(ACCEPTED))
    return (
        lookup_join(matched_forms, new_ids, "inserting_seq")
        .withColumns({"outcome": outcome, "inserts": is_insert})
        .withColumn("saved_id", when(is_accepted(), coalesce("stored_id", "new_id")))
        .drop("fault", "stored_id", "inserting_seq", "new_id")
    )


def build_customer_upserts(
    evaluated_forms: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the final state of each customer inserted or updated by the evaluated forms.

    `updated_at` is the time of the last form that changed a value, using exact comparison.
    """
    accepted_forms = evaluated_forms.filter(is_accepted()).select(
        col("saved_id").alias("customer_id"),
        "seq",
        "requested_at",
        "inserts",
        "person.email",
        struct(*(f"person.{name}" for name in _DETAIL_COLUMNS)).alias("details"),
    )
    customer_changes = (
        with_running(
            accepted_forms,
            ["customer_id"],
            ["seq"],
            {"before": previous_non_null(col("details"))},
        )
        .groupBy("customer_id")
        .agg(
            min_by(struct("details", "email", "requested_at"), "seq").alias("first"),
            max_by("details", "seq").alias("final"),
            expr(
                "max_by(requested_at, seq) FILTER (WHERE details <> before) AS changed_at"
            ),
            bool_or("inserts").alias("inserted"),
        )
    )
    inserts = customer_changes.filter("inserted").selectExpr(
        "customer_id",
        "final.*",
        "first.email",
        "first.requested_at AS created_at",
        "changed_at AS updated_at",
    )
    first_changed_at = when(
        col("first.details") != struct(_DETAIL_COLUMNS), col("first.requested_at")
    )
    updates = customer_changes.join(customers, "customer_id").select(
        "customer_id",
        "final.*",
        "email",
        "created_at",
        coalesce("changed_at", first_changed_at, "updated_at").alias("updated_at"),
    )
    return updates.unionByName(inserts)


def _form_validation_error() -> Column:
    too_long_sql = " OR ".join(
        f"char_length(person.{field.name}) > {field.max_length}"
        for field in SHOP_TABLES["customers"].fields
        if field.max_length
    )
    return when(is_missing_argument(*FORM_KINDS), MISSING_VALUE).when(
        expr(too_long_sql), "too_long"
    )
