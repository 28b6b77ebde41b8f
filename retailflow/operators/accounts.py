"""Resolve which customers exist at each point in a log of inserts, orders, deletes and re-inserts.

Until ids are assigned, a customer is identified by its `stored_id`, or else by the `inserting_seq`
of the form that created it. Only deletes create dependencies between requests, so emails, customers
and forms are grouped into connected components. Components containing a delete are processed
sequentially, and the rest are resolved by aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, xxhash64

from retailflow.operators.components import with_component_id
from retailflow.operators.customers import (
    find_customers_by_email,
    match_forms,
    get_valid_forms,
)
from retailflow.operators.joins import lookup_join, rows_naming, union_by_name
from retailflow.operators.requests import (
    ACCEPTED,
    BLOCKED,
    CREATE_ORDER,
    DELETE_CUSTOMER,
    FORM_KINDS,
    MISSING_VALUE,
    MAX_SEQ,
    SAVE_CUSTOMER,
    UNKNOWN,
    is_accepted,
    is_kind,
)
from retailflow.operators.running import previous_non_null, with_running
from retailflow.operators.serial import process_groups_in_order
from retailflow.sources.scratch import materialize, materialize_all

CUSTOMER_KEY = ["stored_id", "inserting_seq"]

_EVENT_COLUMNS = [
    "group_id",
    "seq",
    "kind",
    "customer_id",
    "customer_seq",
    "email",
    "until",
]
_RESOLVED_EVENT_SCHEMA = (
    "seq long, kind string, outcome string, stored_id long, inserting_seq long"
)


@dataclass(frozen=True)
class AccountState:
    """Customer state before any order request is validated."""

    contested: DataFrame
    plain_matches: DataFrame

    @classmethod
    def of(
        cls,
        requests: DataFrame,
        customers: DataFrame,
        orders: DataFrame,
        order_ends: DataFrame,
    ) -> AccountState:
        """Build the state from materialized requests.

        `order_ends` provides the `order_end` of each stored order that is deleted.
        """
        forms = materialize(get_valid_forms(requests.filter(is_kind(*FORM_KINDS))))
        deletes = requests.filter(is_kind(DELETE_CUSTOMER)).select(_EVENT_COLUMNS[1:5])
        delete_targets = rows_naming(customers, deletes, "customer_id").select(
            "customer_id"
        )
        existing = union_by_name(
            [find_customers_by_email(customers, forms), delete_targets]
        ).groupBy("customer_id")
        existing = materialize(existing.agg(F.max("email").alias("email")))
        delete_blockers = (
            rows_naming(orders, existing, "customer_id")
            .join(order_ends, "order_id", "left")
            .groupBy("customer_id")
            .agg(F.max(coalesce("order_end", lit(MAX_SEQ))).alias("until"))
        )
        events = union_by_name(
            [forms, deletes, existing.join(delete_blockers, "customer_id", "left")]
        )
        events = materialize(events.withColumn("node", _graph_node_id()))
        edges = events.filter("email IS NOT NULL").select(
            "node", xxhash64("email").alias("email")
        )
        grouped = with_component_id(events, "node", edges)
        delete_groups = (
            grouped.filter(is_kind(DELETE_CUSTOMER)).select("group_id").distinct()
        )
        independent_forms = lookup_join(
            grouped.filter(is_kind(*FORM_KINDS)), delete_groups, "group_id", "left_anti"
        )
        dependent_events = lookup_join(grouped, delete_groups, "group_id", "left_semi")
        return cls(
            *materialize_all(
                dependent_events,
                match_forms(independent_forms.select(forms.columns), existing),
            )
        )

    def around(self, create_requests: DataFrame) -> AccountState:
        """Restrict the state to the components that affect, or are affected by, these requests."""
        nodes = create_requests.select(_graph_node_id().alias("node")).distinct()
        groups = (
            lookup_join(self.contested, nodes, "node", "left_semi")
            .select("group_id")
            .distinct()
        )
        dependent_events = lookup_join(self.contested, groups, "group_id", "left_semi")
        referenced_matches = rows_naming(
            self.plain_matches, create_requests.selectExpr("customer_seq AS seq"), "seq"
        )
        return AccountState(*materialize_all(dependent_events, referenced_matches))

    def contesting(self, create_requests: DataFrame) -> DataFrame:
        """Return the create-order requests whose customer is in a component containing a delete."""
        nodes = self.contested.select("node").distinct()
        matched = lookup_join(
            create_requests.withColumn("node", _graph_node_id()),
            nodes,
            "node",
            "left_semi",
        )
        return matched.select(create_requests.columns)

    def settle(self, create_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Resolve the customer for create-order requests, valid forms and deletes.

        Returns the create-order requests that match a customer, and the resolved forms and deletes.
        Deletes also get an `outcome`. `create_requests` must be complete except possibly for their
        customer. Each blocks that customer's deletion `until` its order is deleted; `until` is null
        if the request fails because its book is missing.
        """
        create_requests = create_requests.select(
            *_EVENT_COLUMNS[1:5], "until"
        ).withColumn("node", _graph_node_id())
        # New orders cannot affect a delete that a stored order already blocks permanently.
        may_be_deletable = (
            f"(until = {MAX_SEQ} OR kind = '{DELETE_CUSTOMER}') IS NOT TRUE"
        )
        deletable_nodes = self.contested.filter(may_be_deletable).select(
            "node", "group_id"
        )
        blocking_orders = lookup_join(
            create_requests.filter("until IS NOT NULL"),
            deletable_nodes,
            "node",
            "inner",
        )
        events = union_by_name([self.contested, self._longest_holds(blocking_orders)])
        resolved = materialize(
            process_groups_in_order(
                events.select(_EVENT_COLUMNS), _resolve_events, _RESOLVED_EVENT_SCHEMA
            )
        )
        results = union_by_name([resolved, self.plain_matches])

        saved_forms = results.filter(
            is_kind(SAVE_CUSTOMER) | (col("seq") == col("inserting_seq"))
        )
        form_references = create_requests.filter(
            "customer_id IS NULL AND customer_seq < seq"
        )
        matches = [
            create_requests.filter("customer_id IS NOT NULL").selectExpr(
                "seq", "customer_id AS stored_id"
            ),
            lookup_join(
                form_references,
                saved_forms.selectExpr("seq AS customer_seq", *CUSTOMER_KEY),
                "customer_seq",
                "inner",
            ),
        ]
        customer_key = struct(CUSTOMER_KEY).alias("who")
        accepted_deletes = resolved.filter(is_accepted()).select(
            customer_key, col("seq").alias("end")
        )
        joined = lookup_join(
            union_by_name(matches).select("seq", customer_key), accepted_deletes, "who"
        )
        return joined.filter("(seq > end) IS NOT TRUE").select("seq", "who.*"), results

    def _longest_holds(self, create_requests: DataFrame) -> DataFrame:
        """Collapse a customer's orders between consecutive forms or deletes of a group into one row.

        Only the longest-lived order matters, so this avoids skew from customers with many orders.
        """
        boundaries = self.contested.filter("seq IS NOT NULL").selectExpr(
            "group_id", "seq", "seq AS turn"
        )
        timeline = materialize(union_by_name([create_requests, boundaries]))
        segmented = with_running(
            timeline, ["group_id"], ["seq"], {"since": previous_non_null(col("turn"))}
        )
        segments = segmented.filter("turn IS NULL").groupBy(
            "group_id", "since", *_EVENT_COLUMNS[2:5]
        )
        return segments.agg(F.max("seq").alias("seq"), F.max("until").alias("until"))


def _graph_node_id() -> Column:
    """Hash the stored customer id, or else the `seq` of the form that the request is or references."""
    form_hash = xxhash64(lit("form"), coalesce("customer_seq", "seq"))
    return when(isnull("customer_id"), form_hash).otherwise(xxhash64("customer_id"))


def _resolve_events(events: Iterator[tuple]) -> Iterator[tuple]:
    email_by_key = {}
    blocked_until = {}
    key_by_form_seq = {}
    keys_by_email = defaultdict(set)

    def add_customer(key: tuple, email: str | None, until: int | None) -> None:
        email_by_key[key], blocked_until[key] = email, (
            -MAX_SEQ if until is None else until
        )
        keys_by_email[email].add(key)

    for seq, kind, customer_id, customer_seq, email, until in events:
        key = (
            key_by_form_seq.get(customer_seq)
            if customer_id is None
            else (customer_id, None)
        )
        if seq is None:
            add_customer(key, email, until)
        elif kind in FORM_KINDS:
            if not keys_by_email[email]:
                add_customer((None, seq), email, None)
            key = min(keys_by_email[email])
            if kind == SAVE_CUSTOMER or key == (None, seq):
                key_by_form_seq[seq] = key
            yield seq, kind, None, *key
        elif kind == CREATE_ORDER:
            if key in blocked_until and until is not None:
                blocked_until[key] = max(blocked_until[key], until)
        elif key not in blocked_until:
            has_customer_ref = customer_id is not None or customer_seq is not None
            yield seq, kind, UNKNOWN if has_customer_ref else MISSING_VALUE, None, None
        elif seq < blocked_until[key]:
            yield seq, kind, BLOCKED, *key
        else:
            del blocked_until[key]
            keys_by_email[email_by_key.pop(key)].remove(key)
            yield seq, kind, ACCEPTED, *key
