"""Properties over generated tables: splits restore the whole, keys ignore partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trackstats.operators import add_dense_key, split_table, unite_on_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.text(alphabet="ab ,\"é", max_size=4))
rows = st.lists(st.tuples(st.integers(-5, 5), text, st.one_of(st.none(), st.floats(-1e6, 1e6))), min_size=0, max_size=40)


@SETTINGS
@given(rows=rows)
def test_split_then_unite_restores_rows(spark, rows):
    keyed = [(i, a, b, c) for i, (a, b, c) in enumerate(rows)]
    wide = spark.createDataFrame(keyed, "k long, a int, b string, c double")
    parts = split_table(wide, "k", {"left": ["a"], "right": ["b", "c"]})
    back = unite_on_key(parts, "k").select("k", "a", "b", "c")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(keyed, key=repr)


@SETTINGS
@given(rows=rows, parts_in=st.integers(1, 6), parts_out=st.integers(1, 5))
def test_dense_key_ignores_partitioning(spark, rows, parts_in, parts_out):
    df = spark.createDataFrame(rows, "a int, b string, c double")
    one = add_dense_key(df.coalesce(1), ["a", "b"], name="k", partitions=2)
    many = add_dense_key(df.repartition(parts_in), ["a", "b"], name="k", partitions=parts_out)

    def pairs(d):
        return sorted(((r["k"], r["a"], r["b"]) for r in d.collect()), key=repr)

    got_one, got_many = pairs(one), pairs(many)
    assert got_one == got_many
    assert sorted(k for k, _, _ in got_one) == list(range(len(rows)))
