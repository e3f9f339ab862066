"""Cleaning steps on hand-written listing rows, and the quarantine accounting."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import row_bag
from toponorm.operators import cleaning

# Made-up listing rows for the test: test ids, blanks, NaN, an empty row and a column set only on
# excluded rows.
SCHEMA = ("row_id bigint, id bigint, id_modalidade bigint, status bigint, cidade string, bairro string, "
          "preco double, only_excluded string, always_blank string")
NAN = float("nan")
ROWS = [
    (0, 0, 1, 1, "Uberaba", "Centro", 1.0, "x", ""),
    (1, 2, 1, 1, "belo horizonte", "savassi", None, None, ""),
    (2, 3, 2, 2, "SÃO JOÃO DEL REI ", "", NAN, None, ""),
    (3, 4, 9, 7, "Uberlandia", None, None, None, ""),
    (4, 5, 3, 1, "", "Centro", None, None, ""),
    (5, 6, 3, 1, None, "Centro", None, None, ""),
    (6, None, None, None, None, None, NAN, None, None),
    (7, None, 3, None, " ", "Centro", None, None, ""),
    (8, 14, 1, 1, "Pibu", "Centro", None, "x", ""),
]


def listings(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_clean_records_hand_written(spark):
    out = cleaning.clean_records(listings(spark), drop_columns=True)
    rows = {r.row_id: r for r in out.collect()}
    assert sorted(rows) == [1, 2, 3, 7]
    assert (rows[1].id_modalidade, rows[1].status) == ("Venda", "Ativo")
    assert (rows[2].id_modalidade, rows[2].status, rows[2].bairro, rows[2].cidade) == \
        ("Aluguel", "Inativo", None, "SÃO JOÃO DEL REI ")
    assert (rows[3].id_modalidade, rows[3].status) == ("9", "7")
    assert (rows[7].id_modalidade, rows[7].status, rows[7].cidade) == ("Temporada", None, " ")
    assert "only_excluded" not in out.columns
    assert "always_blank" in out.columns
    assert "preco" not in out.columns
    assert {r.always_blank for r in out.collect()} == {""}
    every_text = cleaning.clean_records(listings(spark), drop_columns=True, blank_all_text=True)
    assert "always_blank" in every_text.columns and {r.always_blank for r in every_text.collect()} == {None}


def test_census_treats_nan_as_missing(spark):
    remaining = cleaning.drop_empty_rows(cleaning.exclude_ids(listings(spark)))
    kept = {r.column_name: r.kept for r in cleaning.column_census(remaining).collect()}
    assert kept["preco"] is False and kept["only_excluded"] is False and kept["always_blank"] is True


def test_dropped_and_kept_account_for_every_row(spark):
    df = listings(spark)
    dropped = {r.row_id: r.reason for r in cleaning.dropped_rows(df).collect()}
    kept = {r.row_id for r in cleaning.clean_records(df).collect()}
    assert dropped == {0: "excluded_id", 4: "no_city", 5: "no_city", 6: "empty_row", 8: "excluded_id"}
    assert kept.isdisjoint(dropped) and kept | set(dropped) == {r[0] for r in ROWS}


def test_result_does_not_depend_on_partitioning(spark):
    df = listings(spark)
    one = cleaning.clean_records(df.coalesce(1)).collect()
    many = cleaning.clean_records(df.repartition(5, F.col("row_id"))).collect()
    assert row_bag(one) == row_bag(many)
