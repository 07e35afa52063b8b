"""Totals beyond bigint and very long quoted fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trackstats.functions import field_count
from trackstats.plans.reports import artist_release_span, releases_per_year, top10_artists_streams

SONGS = "song_id long, track_name string, artist_name string, artist_count int, released_date date, streams long"


def test_totals_beyond_bigint_raise(spark, ansi):
    rows = [(i, "t", "a", 1, None, 9 * 10**18) for i in range(2)] + [(2, "t", "b", 1, None, 5)]
    songs = spark.createDataFrame(rows, SONGS)
    for report in (top10_artists_streams, releases_per_year, artist_release_span):
        with pytest.raises(Exception, match="exceeds bigint"):
            report(songs).collect()
    fitting = top10_artists_streams(songs.where("song_id > 0")).collect()
    assert [(r.artist_name, r.total_streams) for r in fitting] == [("a", 9 * 10**18), ("b", 5)]


def test_fields_of_a_very_long_quoted_title(spark):
    line = '"' + 'x""y, ' * 20_000 + '",b,c'
    assert spark.createDataFrame([(line,)], "line string").select(field_count(F.col("line"))).first()[0] == 3
