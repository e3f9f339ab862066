"""Text forms of names: hand-written cases and properties against Python's own strings."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from toponorm.functions import text

# Made-up names for the test, with accents, decomposed marks, ligatures, quotes and padding.
CASES = [
    ("São João del Rei", "sao joao del rei", "Sao Joao Del Rei", "sao-joao-del-rei", "são joão del rei"),
    ("Pingo-d'Água", "pingo-d'agua", "Pingo-D'Agua", "pingo-d'agua", "pingo-d'água"),
    ("Straße", "strae", "Strasse", "strasse", "straße"),
    (" A  b\t", " a  b\t", " A  B\t", "-a--b\t", " a  b"),
    ("3o distrito", "3o distrito", "3O Distrito", "3o-distrito", "3o distrito"),
    ("SÃO JOÃO", "sao joao", "Sao Joao", "sao-joao", "são joão"),
    ("Pipi d’Oeste", "pipi doeste", "Pipi D'Oeste", "pipi-d'oeste", "pipi d’oeste"),
    ("", "", "", "", ""),
    (" \t", " \t", " \t", "-\t", ""),
]

NFD = unicodedata.normalize("NFD", "Guaçuí")


def run(spark, values, column):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    return [r[0] for r in df.select(column).collect()]


def test_hand_written_forms(spark):
    values = [c[0] for c in CASES]
    assert run(spark, values, text.fold_key("value")) == [c[1] for c in CASES]
    assert run(spark, values, text.ascii_title("value")) == [c[2] for c in CASES]
    assert run(spark, values, text.slugify("value")) == [c[3] for c in CASES]
    assert run(spark, values, text.lookup_key("value")) == [c[4] for c in CASES]


def test_nfd_and_nfc_fold_alike(spark):
    nfc = unicodedata.normalize("NFC", NFD)
    assert run(spark, [NFD, nfc], text.fold_key("value")) == ["guacui", "guacui"]


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "value string")
    row = df.select(text.fold_key("value"), text.ascii_title("value"), text.slugify("value"),
                    text.lookup_key("value")).first()
    assert list(row) == [None, None, None, None]


def test_lookup_removes_unicode_trailing_whitespace(spark):
    values = ["Uberaba ", "Uberaba \x1c", " Uberaba\n", "Uber aba"]
    assert run(spark, values, text.lookup_key("value")) == ["uberaba", "uberaba", " uberaba", "uber aba"]


names = st.text(alphabet=st.sampled_from(list("aAçÇãÃéÉ ’'-\tßæ0x.ÓóñÑİΣσﬁ™\u2003\u00a0\x1c\u0301\u0303Ł")),
                max_size=12)


@settings(max_examples=12, deadline=None)
@given(st.lists(names, min_size=1, max_size=20))
def test_properties_match_python(spark, values):
    folded = run(spark, values, text.fold_key("value"))
    titled = run(spark, values, text.ascii_title("value"))
    lookups = run(spark, values, text.lookup_key("value"))
    for value, f, t, lk in zip(values, folded, titled, lookups):
        assert f == text.fold_text(value)
        assert f.isascii()
        if f == f.lower():
            # NFKD after lowercasing can bring capitals back (™ gives TM); otherwise folding is idempotent.
            assert text.fold_text(f) == f
        assert t.isascii()
        assert lk == value.lower().rstrip()
    assert run(spark, titled, text.ascii_title("value")) == titled


def test_top_city_values_have_no_fixed_number(spark, scratch):
    from toponorm.plans import text_jobs

    rows = spark.range(40_000).selectExpr("id as row_id", "if(id % 8 = 0, concat('rare ', id), concat('city ', id % 40)) as cidade")
    rows.write.parquet(f"{scratch}/property_listings.parquet")
    got = {r.cidade: r.n_rows for r in text_jobs.approx_top_city_values(spark, scratch).collect()}
    assert set(got) == {f"city {at}" for at in range(40) if at % 8}
    assert all(abs(count - 1000) <= 200 for count in got.values())
