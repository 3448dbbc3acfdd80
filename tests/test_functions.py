"""Column expressions: validity, kinds, reasons, UTC buckets, location parsing."""

from __future__ import annotations

import datetime as dt

from ratingkit.functions import ratings as R


def test_rating_validity_kind_and_reason(spark):
    values = [None, 0.0, 1.0, 10.0, 7.5, -1.0, 11.0, 99.0, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "rating double")
    got = df.select("rating", R.is_valid_rating("rating").alias("valid"),
                    R.is_explicit_rating("rating").alias("explicit"),
                    R.rating_kind("rating").alias("kind"),
                    R.reject_reason("rating").alias("reason")).collect()
    table = {(None if r.rating is None or r.rating != r.rating else r.rating):
             (r.valid, r.explicit, r.kind, r.reason) for r in got}
    assert table[0.0] == (True, False, "implicit", None)
    assert table[1.0] == (True, True, "explicit", None)
    assert table[10.0] == (True, True, "explicit", None)
    for bad in (7.5, -1.0, 11.0, 99.0):
        assert table[bad] == (False, False, None, "rating_out_of_range")
    nulls = [r for r in got if r.rating is None]
    assert (nulls[0].valid, nulls[0].kind, nulls[0].reason) == (False, None, "rating_null")


def test_utc_buckets_ignore_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    ts = [0, 86399, 86400, 1262303999, 1262304000, 1406764800]
    df = spark.createDataFrame([(t,) for t in ts], "ts long")
    want = [(dt.datetime.fromtimestamp(t, dt.UTC).date(),
             dt.datetime.fromtimestamp(t, dt.UTC).date().replace(day=1)) for t in ts]
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [(r.d, r.m) for r in df.select(R.utc_day("ts").alias("d"),
                                                 R.utc_month("ts").alias("m")).collect()]
            assert got == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
