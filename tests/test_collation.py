"""Test search and uniqueness checks under the Unicode collation."""

from __future__ import annotations

import pytest

from retailflow.cli import main
from retailflow.plans import audits, delivery_reports, imports, inserts, search
from retailflow.sources.store import Store
from tests.shops import NOW, collect_as_dict, make_import_lines, make_row

NAMES = ["Straße", "STRASSE  ", "Strasse", "Strasse"]
NAMES += ["\ufb02or", "Ｆｌｏｒ", " flor", "f-lor", "", "Søl"]


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000_000])
def test_search_ignores_case_accents_width_and_ligatures(
    spark, settings, make_shop, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    shop = make_shop(
        publishers=[make_row("publishers", *values) for values in enumerate(NAMES)]
    )
    expected = {
        "strasse": (4, 3, 0),
        "STRA\u0301ẞE ": (4, 3, 0),
        "Flór": (2, 2, 4),
        " flor": (1, 1, 6),
        "fl or": (0, 0, None),
        "  ": (1, 1, 8),
        "sol": (1, 1, 9),
    }
    results = search.find(
        spark, shop, "publishers.name", [*expected, "sol", None]
    ).collect()
    assert sorted((row.term, row[2:]) for row in results) == sorted(expected.items())


def test_find_accepts_terms_and_rejects_sensitive_fields(spark, make_shop, capsys):
    shop = make_shop(publishers=[make_row("publishers", 4711, "Straße")])
    main(["find", shop, "publishers.name", "strasse", "other"])
    assert capsys.readouterr().out.count("4711") == 1
    with pytest.raises(ValueError):
        search.find(spark, shop, "app_users.password", ["a guess"])


@pytest.mark.parametrize("collated", [False, True])
def test_uniqueness_checks_use_collation_only_when_enabled(spark, make_shop, collated):
    shop = make_shop(
        publishers=[
            make_row("publishers", 1, "Straße"),
            make_row("publishers", 2, "Strasse"),
        ],
        import_lines=make_import_lines(publishers=["1,Straße", "2,Strasse"]),
    )
    audit_df = audits.check_stored_rules(spark, shop, collated)
    fullwidth_df = spark.sql("SELECT 1 AS seq, 'Ｓtrasse' AS name")
    store = Store.open(spark, None, seed=shop)
    _, insert_results_df = inserts.insert_rows(
        store, "publishers", fullwidth_df, NOW, collated=collated
    )
    duplicates_detected = [
        collect_as_dict(audit_df, "table_name", "unique_faults")["publishers"] == 1,
        delivery_reports.check_unique_values(spark, shop, collated).count() == 2,
        imports.csv_load_table(spark, shop, "publishers", collated=collated).count()
        == 1,
        insert_results_df.first().rule == "unique",
    ]
    assert duplicates_detected == [collated] * 4
