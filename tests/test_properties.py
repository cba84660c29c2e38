"""Property tests on generated raw catalogs (all rows are made up by the generator)."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tracklens.operators import distributions as D

_record = st.tuples(
    st.integers(min_value=0, max_value=40),                      # row_id (repeats allowed)
    st.sampled_from(["a", "b", "c", "d", None]),                 # track_id
    st.one_of(st.none(), st.integers(min_value=-10, max_value=130)),   # popularity
    st.one_of(st.none(), st.sampled_from([-1, 0, 1, 60_000, 900_000, 900_001])),  # duration_ms
    st.one_of(st.none(), st.sampled_from(["Pop", " pop", "rock\t", ""])),          # track_genre
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=100), min_size=1, max_size=60))
def test_histogram_and_buckets_count_every_value(spark, pops):
    df = spark.createDataFrame([(p,) for p in pops], "popularity int")
    hist = D.equal_width_histogram(df, "popularity", 50).collect()
    assert len(hist) == 50 and sum(r["tracks"] for r in hist) == len(pops)
    from tracklens import catalog
    buckets = D.bucket_counts(df, "popularity", catalog.POPULARITY_BUCKETS).collect()
    assert sum(r["tracks"] for r in buckets) == len(pops)
