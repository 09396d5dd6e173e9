from registerlake import jobs


def test_approx_canton_counts_within_bound(spark, sf001):
    exact = {r.canton: r for r in jobs.build_canton_statistics(spark, sf001).collect()}
    approx = {r.canton: r for r in jobs.approx_canton_statistics(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for canton, a in approx.items():
        e = exact[canton]
        assert a.total_publications == e.total_publications and a.active_months == e.active_months
        for col in ["total_companies", "active_companies", "deleted_companies", "aktiengesellschaft_count",
                    "gmbh_count"]:
            want, got = e[col], a[col]
            limit = 1 if want < 34 else 0.03 * want
            assert got >= 0 and abs(got - want) <= limit, (canton, col, want, got)
            if want == 0:
                assert got == 0
