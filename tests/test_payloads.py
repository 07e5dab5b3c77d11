"""Payload decoding and keyed loads against a plain-Python statement of the rules."""

from collections import Counter

import pytest

from marquee.operators import loads
from marquee.plans import jobs
from marquee.sources.tables import Tables
from tests import payload_model as pm


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir", "big"])
def folder(request):
    if request.param == "big":
        from tests.conftest import data_root
        import os
        return os.path.join(data_root(), "sf0.1")
    return request.getfixturevalue(request.param)


def _rows(spark, folder):
    return [r.asDict() for r in Tables(spark, folder).crawl_payloads.collect()]


def test_fact_records_round_trip(spark, folder):
    got = sorted(tuple(r) for r in jobs.fact_payload_records(spark, folder).collect())
    assert got == sorted(pm.records(_rows(spark, folder), "crawl_fact_data", pm.FACT_FIELDS))


def test_dim_records_round_trip(spark, folder):
    got = sorted(tuple(r) for r in jobs.dim_payload_records(spark, folder).collect())
    assert got == sorted(pm.records(_rows(spark, folder), "crawl_dim_data", pm.DIM_FIELDS))


def test_rejects_are_the_undecodable_payloads(spark, folder):
    got = sorted(r.payload_id for r in jobs.payload_rejects(spark, folder).collect())
    assert got == sorted(r["payload_id"] for r in _rows(spark, folder) if pm.decode(r["payload"]) is None)


def test_key_violations(spark, folder):
    rows = _rows(spark, folder)
    keys = []
    for r in pm.final_tries(rows, "crawl_fact_data"):
        for rec in pm.decode(r["payload"]) or []:
            d = pm.iso(rec.get("crawled_date"))
            if d and rec.get("id") is not None and rec.get("market") is not None:
                keys.append((d, rec["id"], rec["market"]))
    stored = {(r.crawled_date, r.id, r.market) for r in Tables(spark, folder).movie_revenue.collect()}
    copies = Counter(keys)
    want = sorted((k[0], k[1], k[2], k in stored, n) for k, n in copies.items() if k in stored or n > 1)
    got = sorted(tuple(r) for r in jobs.fact_key_violations(spark, folder).collect())
    assert got == want


def test_dimension_upsert(spark, folder):
    rows = _rows(spark, folder)
    recs = []
    for r in pm.final_tries(rows, "crawl_dim_data"):
        for rec in pm.decode(r["payload"]) or []:
            d = pm.iso(rec.get("crawled_date"))
            if d and rec.get("movie_id") is not None:
                recs.append((d, rec.get("title"), rec.get("url"), rec.get("director"), rec["movie_id"]))

    def order(rec):
        return tuple((x is not None, x) for x in rec[:4])

    movies = {r.movie_id: [r.title, r.movie_id, r.url, r.director, r.crawled_date]
              for r in Tables(spark, folder).movies.collect()}
    for rec in sorted(recs, key=order):
        d, title, url, director, mid = rec
        if mid in movies:
            movies[mid][4] = d
        else:
            movies[mid] = [title, mid, url, director, d]
    def key(row):
        return tuple((x is None, str(x)) for x in row)

    got = sorted((tuple(r) for r in jobs.dimension_batch_upsert(spark, folder).collect()), key=key)
    assert got == sorted((tuple(v) for v in movies.values()), key=key)


def test_fact_append_unique_rules(spark):
    existing = spark.createDataFrame([(1, "5", "2023-06-12", "tt01", "M")],
                                     "rank int, revenue string, crawled_date string, id string, market string") \
        .selectExpr("rank", "revenue", "to_date(crawled_date) crawled_date", "id", "market")
    incoming = spark.createDataFrame(
        [(3, "7", "2023-06-12", "tt01", "M"), (9, "1", "2023-06-13", "tt01", "M"),
         (1, "2", "2023-06-13", "tt01", "M"), (1, "10", "2023-06-14", "tt01", "M"),
         (1, "09", "2023-06-14", "tt01", "M")],
        "rank int, revenue string, crawled_date string, id string, market string") \
        .selectExpr("rank", "revenue", "to_date(crawled_date) crawled_date", "id", "market")
    got = sorted((r.crawled_date.isoformat(), r.rank, r.revenue)
                 for r in loads.fact_append_unique(existing, incoming).collect())
    assert got == [("2023-06-13", 1, "2"), ("2023-06-14", 1, "09")]
    with pytest.raises(loads.KeyConflict):
        loads.fact_append_unique(existing, incoming, on_conflict="error")


def test_payload_replay_drift(spark, folder):
    rows = _rows(spark, folder)
    stored = {(r.crawled_date, r.id, r.market): (r.rank, r.revenue) for r in Tables(spark, folder).movie_revenue.collect()}
    want = set()
    for r in pm.final_tries(rows, "crawl_fact_data"):
        for rec in pm.decode(r["payload"]) or []:
            d, rank = pm.iso(rec.get("crawled_date")), pm.as_int(rec.get("rank"))
            if d is None or rank is None or rec.get("id") is None or rec.get("market") is None:
                continue
            key = (d, rec["id"], rec["market"])
            if key in stored and stored[key] != (rank, rec.get("revenue")):
                want.add((*key, stored[key][0], rank, stored[key][1], rec.get("revenue")))
    got = {tuple(r) for r in jobs.payload_replay_drift(spark, folder).collect()}
    assert got == want


def test_only_lists_of_quoted_records_are_decoded(spark):
    """Payloads made up for the test, each with the records it should give."""
    from marquee.operators.payloads import decoded

    cases = [("[{'id': 'a', 'market': 'M'}]", [("a", "M")]), ("[]", []), ("{'id': 'a', 'market': 'M'}", None),
             ("[{'id': 'a', 'market': 'M'}] junk", None), ("[{'id': 1, 'market': 'M'}]", None), ("[{'id': 'a'", None),
             ("[{'id': 'a\tb', 'market': 'x\\xa0y'}]", [("a\tb", "x\xa0y")]), ("[{'id': 'say \"x\"', 'market': 'a: b'}]", [('say "x"', "a: b")]),
             (None, None)]
    rows = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "payload_id long, payload string")
    got = {r.payload_id: r.records and [tuple(x) for x in r.records] for r in decoded(rows, ["id", "market"]).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}
    assert {r.payload_id for r in decoded(rows, []).where("records IS NULL").collect()} == \
        {i for i, (_, want) in enumerate(cases) if want is None}
