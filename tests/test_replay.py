"""Replaying the whole log gives what applying its requests one at a time gives."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal
from functools import partial

import pytest

from retailflow.operators import interleaving
from retailflow.operators.requests import KEY_KINDS
from retailflow.plans import booking
from retailflow.plans.replay import replay_all_requests, replay_linked_requests
from tests.overlap import started_together
from tests.serial_shop import SerialShop
from tests.shops import (
    DAY,
    assert_same_rows,
    make_book,
    customer,
    make_order_line,
    order,
    read_input_tables,
    make_request,
    rows_of,
    read_store_tables,
    write_input_tables,
)

SALE_ARGS = {"quantity": 1, "unit_price": Decimal(5), "order_date": DAY}
# A made-up person who gives the email of customer 2.
PERSON = {"first_name": "Eva", "last_name": "Sol", "email": "READER2@shop.example"}

# Requests that decide one another, each with its outcome.
DEPENDENT_REQUESTS = [
    # A book moves twice, another takes its first id, and sales follow the ids of the moment.
    ("accepted", make_request(1, "rekey_book", book_id=1, new_book_id=10)),
    ("unknown_book", make_request(2, "add_line", order_id=1, book_id=1, **SALE_ARGS)),
    ("accepted", make_request(3, "rekey_book", book_id=10, new_book_id=11)),
    ("accepted", make_request(4, "rekey_book", book_id=2, new_book_id=1)),
    ("accepted", make_request(5, "add_line", order_id=1, book_id=1, **SALE_ARGS)),
    # The added line shields the stored line of book 3, so only order 2 logs a stored line.
    ("accepted", make_request(6, "delete_last_line", order_id=1)),
    ("accepted", make_request(7, "delete_last_line", order_id=2)),
    ("blocked", make_request(8, "delete_book", book_id=3)),
    ("blocked", make_request(9, "delete_customer", customer_id=2)),
    ("duplicate_email", make_request(10, "add_customer", person=PERSON)),
    ("accepted", make_request(11, "delete_order", order_id=1)),
    ("accepted", make_request(12, "delete_order", order_id=2)),
    ("accepted", make_request(13, "delete_book", book_id=3)),
    ("blocked", make_request(14, "delete_book", book_id=4)),
    # The refused order leaves the customer free to go, and that frees the email.
    (
        "unknown_book",
        make_request(15, "create_order", customer_id=2, book_id=3, **SALE_ARGS),
    ),
    ("accepted", make_request(16, "delete_customer", customer_id=2)),
    ("accepted", make_request(17, "add_customer", person=PERSON)),
    (
        "unknown_customer",
        make_request(18, "create_order", customer_id=2, book_id=11, **SALE_ARGS),
    ),
    ("accepted", make_request(19, "delete_book", book_id=11)),
    # The new customer orders, edits and pays the order, leaves once it is gone, and comes back.
    (
        "accepted",
        make_request(20, "create_order", customer_seq=17, book_id=4, **SALE_ARGS),
    ),
    (
        "accepted",
        make_request(
            21, "update_line", order_seq=20, quantity=3, unit_price=Decimal(7)
        ),
    ),
    (
        "accepted",
        make_request(
            22, "pay_remainder", order_seq=20, amount=Decimal(1), method="tarjeta"
        ),
    ),
    ("blocked", make_request(23, "delete_customer", customer_seq=17)),
    ("accepted", make_request(24, "delete_order", order_seq=20)),
    ("unknown_order", make_request(25, "set_status", order_seq=20, status="enviado")),
    ("no_line", make_request(26, "delete_line", order_seq=20)),
    ("accepted", make_request(27, "delete_customer", customer_seq=17)),
    (
        "unknown_customer",
        make_request(28, "create_order", customer_seq=17, book_id=4, **SALE_ARGS),
    ),
    ("accepted", make_request(29, "save_customer", person=PERSON)),
    (
        "accepted",
        make_request(30, "create_order", customer_seq=29, book_id=4, **SALE_ARGS),
    ),
    (
        "accepted",
        make_request(
            31, "pay_remainder", order_seq=30, amount=Decimal(2), method="tarjeta"
        ),
    ),
    # A thousand rekeys, each of which needs the one before.
    ("accepted", make_request(999, "rekey_book", book_id=4, new_book_id=1000)),
    *(
        ("accepted", make_request(key, "rekey_book", book_id=key, new_book_id=key + 1))
        for key in range(1000, 2000)
    ),
    (
        "accepted",
        make_request(2000, "add_line", order_seq=30, book_id=2000, **SALE_ARGS),
    ),
]

# Each order decides the next book's delete, and that the next order, so each takes its own turn.
CASCADING_REQUESTS = [
    ("accepted", make_request(1, "add_line", order_id=1, book_id=11, **SALE_ARGS)),
    ("blocked", make_request(2, "delete_book", book_id=11)),
    (
        "accepted",
        make_request(3, "create_order", customer_id=2, book_id=11, **SALE_ARGS),
    ),
    # The customer stays because of that order, and so can order another book.
    ("blocked", make_request(4, "delete_customer", customer_id=2)),
    (
        "accepted",
        make_request(5, "create_order", customer_id=2, book_id=12, **SALE_ARGS),
    ),
    ("blocked", make_request(6, "delete_book", book_id=12)),
    # The book that stayed keeps another from taking its id, so the sale is not of that other one.
    ("id_in_use", make_request(7, "rekey_book", book_id=13, new_book_id=12)),
    (
        "accepted",
        make_request(8, "create_order", customer_id=1, book_id=12, **SALE_ARGS),
    ),
    ("accepted", make_request(9, "delete_book", book_id=13)),
    (
        "unknown_book",
        make_request(10, "add_line", order_seq=8, book_id=13, **SALE_ARGS),
    ),
]
UNRELATED_REQUESTS = [
    make_request(seq, "create_order", customer_id=1, book_id=1, **SALE_ARGS)
    for seq in range(100, 400)
] + [make_request(seq, "delete_book", book_id=seq) for seq in range(400, 500)]


@pytest.fixture(scope="module")
def shops(data_dir, awkward_shop, tmp_path_factory) -> dict[str, str]:
    chain = write_input_tables(
        tmp_path_factory.mktemp("chain"),
        customers=[customer(1), customer(2)],
        books=[make_book(key) for key in (1, 2, 3, 4)],
        sales_orders=[order(1), order(2, customer_id=2)],
        order_lines=[make_order_line(1, 1, 3), make_order_line(2, 2, 4)],
        linked_requests=[made for _, made in DEPENDENT_REQUESTS],
    )
    sample = str(data_dir / "sf0.001")
    return {
        "unlinked": sample,
        "sample": sample,
        "awkward": awkward_shop,
        "chain": chain,
    }


def replay_serially(folder: str, with_linked: bool = True) -> SerialShop:
    tables = read_input_tables(folder)
    linked = [
        made for made in tables["linked_requests"] if made["kind"] not in KEY_KINDS
    ]
    log = (linked if with_linked else []) + tables["shop_requests"]
    return SerialShop(tables | {"shop_requests": log}, linked=True)


@pytest.fixture(scope="module")
def replayed(request, spark, shops, tmp_path_factory):
    """Per shop: the results of two runs, the store, and the first run's catalogue passes."""
    stores = tmp_path_factory.mktemp("stores")
    judge = interleaving._judge_catalogue
    passes = Counter()

    def counted(events):
        passes[events.sparkSession] += 1
        return judge(events)

    def run(name: str) -> tuple[list[dict], list[dict], str, int]:
        replay = replay_all_requests if name == "unlinked" else replay_linked_requests
        session = spark.newSession()
        folder = str(stores / name)
        first = rows_of(replay(session, shops[name], folder))
        needed = passes[session]
        return first, rows_of(replay(session, shops[name], folder)), folder, needed

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(interleaving, "_judge_catalogue", counted)
        with started_together(request, run) as results:
            yield results


@pytest.mark.parametrize("name", ["unlinked", "sample", "awkward", "chain"])
def test_the_replay_is_serial_and_a_rerun_does_nothing(spark, shops, replayed, name):
    serial = replay_serially(shops[name], with_linked=name != "unlinked")
    first, second, folder, passes = replayed[name].result()
    assert_same_rows(first, serial.results)
    assert second == []
    for table, rows in read_store_tables(spark, folder, *serial.tables).items():
        assert_same_rows(rows, serial.tables[table].values())
    assert 2 <= passes <= 6


def test_the_serial_model_meets_the_cases_that_matter(shops):
    chain, awkward = (replay_serially(shops[name]) for name in ("chain", "awkward"))
    assert [result["outcome"] for result in chain.results] == [
        outcome for outcome, _ in DEPENDENT_REQUESTS
    ]
    assert [paid["amount"] for paid in chain.tables["payments"].values()] == [3]
    rare = {
        "blocked",
        "id_in_use",
        "no_line",
        "out_of_range",
        "duplicate_email",
        "unknown_kind",
    }
    assert rare <= {result["outcome"] for result in awkward.results}


def test_later_turns_judge_only_what_has_changed(spark, make_shop, monkeypatch):
    folder = make_shop(
        customers=[customer(1), customer(2)],
        books=[make_book(key) for key in (1, 11, 12, 13)],
        sales_orders=[order(1)],
        linked_requests=[made for _, made in CASCADING_REQUESTS] + UNRELATED_REQUESTS,
    )
    judged = {"_settle_trade": [], "_judge_catalogue": []}

    def counting(step, sizes, rows, *others):
        sizes.append(rows.count())
        return step(rows, *others)

    for name, sizes in judged.items():
        step = getattr(interleaving, name)
        monkeypatch.setattr(interleaving, name, partial(counting, step, sizes))
    serial = replay_serially(folder).results
    assert_same_rows(rows_of(replay_linked_requests(spark, folder)), serial)
    assert [result["outcome"] for result in serial[:10]] == [
        outcome for outcome, _ in CASCADING_REQUESTS
    ]
    for first, *later in judged.values():
        assert first > 100 and len(later) >= 2 and max(later) <= len(CASCADING_REQUESTS)


def test_requests_are_sorted_only_for_an_id_or_a_book_that_changes(
    spark, make_shop, monkeypatch
):
    payment = {"order_id": 1, "amount": Decimal(1), "method": "efectivo"}
    log = [
        make_request(1, "rekey_book", book_id=2, new_book_id=3),
        make_request(2, "add_line", order_id=1, book_id=3, **SALE_ARGS),
        *(
            make_request(seq, "add_line", order_id=1, book_id=1, **SALE_ARGS)
            for seq in range(10, 30)
        ),
        *(make_request(seq, "register_payment", **payment) for seq in range(30, 40)),
        *(
            make_request(seq, "set_status", order_id=1, status="pendiente")
            for seq in range(40, 90)
        ),
    ]
    stored = {
        "customers": [customer(1)],
        "books": [make_book(1), make_book(2)],
        "sales_orders": [order(1)],
    }
    folder = make_shop(shop_requests=log, **stored)
    sorted_rows = Counter()

    def counting(step, rows, *others):
        sorted_rows[step.__name__] += rows.count()
        return step(rows, *others)

    for module, name in ((booking, "with_new_ids"), (interleaving, "with_running")):
        monkeypatch.setattr(module, name, partial(counting, getattr(module, name)))
    assert_same_rows(
        rows_of(replay_all_requests(spark, folder)), replay_serially(folder).results
    )
    assert sorted_rows == {"with_new_ids": 21 + 10, "with_running": 3}
