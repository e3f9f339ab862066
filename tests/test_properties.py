"""Property tests: global ranks and keyed dictionaries against Python, under repartitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from toponorm.operators.dictionary import keyed_dictionary
from toponorm.operators.ranking import global_row_number


@settings(max_examples=8, deadline=None)
@given(st.sets(st.integers(min_value=-10**6, max_value=10**6), min_size=1, max_size=300),
       st.integers(min_value=1, max_value=9))
def test_global_row_number_is_the_rank(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(partitions)
    got = {r.v: r.seq for r in global_row_number(df, "v", "seq", partitions=partitions).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}


records = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.text(alphabet="xyz", max_size=3)),
                   min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(records, st.integers(min_value=1, max_value=7))
def test_keyed_dictionary_last_value_first_position(spark, rows, partitions):
    data = [(k, v, i) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, v string, pos long").repartition(partitions)
    got = {r.key: (r.value, r.pos) for r in keyed_dictionary(df, "k", "v", ["pos"]).collect()}
    want = {}
    for k, v, i in data:
        want[k] = (v, want[k][1] if k in want else i)
    assert got == want
