import datetime as dt
import os

from conftest import bronze, doc, notice
from registerlake import jobs
from registerlake.plans import cantons, pipeline
from registerlake.sources.store import TableStore

PUBLICATIONS = "company_uid string, shab_id bigint, shab_date date, registry_office_canton string"


def test_moves_follow_the_order_of_notices(spark):
    day = dt.date.fromisoformat
    rows = [("A", 1, day("2020-01-05"), "ZH"), ("A", 2, day("2021-03-01"), "BE"), ("A", None, day("2021-03-01"), "ZH"),
            ("A", 3, day("2021-09-01"), "BE"), ("A", 4, None, "GE"), ("A", 5, day("2022-01-01"), None),
            ("B", 6, day("2021-01-01"), "ZH"), ("B", 7, day("2021-02-01"), "BE"), ("C", 8, day("2021-01-01"), "VD")]
    flows = cantons.migration_flows(spark.createDataFrame(rows, PUBLICATIONS)).collect()
    assert {tuple(r) for r in flows} == {(2021, "ZH", "BE", 3, 2), (2021, "BE", "ZH", 1, 1)}


def test_density_counts_a_company_in_each_of_its_cantons(spark):
    day = dt.date.fromisoformat
    companies = spark.createDataFrame([("A", day("2020-01-05")), ("B", day("2020-07-01")), ("C", None), ("D", day("2020-01-01"))],
                                      "company_uid string, first_observed_shab_date date")
    notices = spark.createDataFrame([("A", 1, None, "ZH"), ("A", 2, None, "ZH"), ("A", 3, None, "BE"), ("B", 4, None, "ZH"),
                                     ("C", 5, None, "ZH"), ("B", 6, None, None)], PUBLICATIONS)
    people = spark.createDataFrame([("ZH", 2020, 4000), ("BE", 2019, 1000)], "canton string, year int, residents bigint")
    found = {tuple(r) for r in cantons.density_trend(companies, notices, people).collect()}
    assert found == {("ZH", 2020, 2, 4000, 0.5), ("BE", 2020, 1, None, None)}


def test_summaries_forget_what_a_newer_delivery_replaced(spark, scratch):
    # Made-up deliveries: the second one moves notice 1 to another canton and month.
    first = doc(uid="CHE1", name="A", shabDate="2024-01-10", shabPub=[notice(1, "2024-01-10", "ZH")])
    second = doc(uid="CHE1", name="A", shabDate="2024-03-01", shabPub=[notice(1, "2024-02-20", "BE"), notice(2, "2024-03-01", "BE")])
    other = doc(uid="CHE2", name="B", shabDate="2024-01-11", shabPub=[notice(3, "2024-01-11", "ZH")])
    store = TableStore(spark, f"{scratch}/rolling", buckets=8)
    for batch_id, rows in enumerate([[(first, "2024-01-12 00:00:00"), (other, "2024-01-12 00:00:00")], [(second, "2024-03-02 00:00:00")]]):
        cantons.refresh_summaries(store, pipeline.refresh_silver(spark, store, bronze(spark, rows), str(batch_id)).touched)
    found = {(r.canton, r.last_month.month): (r.publications, r.companies)
             for r in cantons.rolling_companies(store, dt.date(2024, 3, 31), months=2).collect()}
    assert found == {("ZH", 1): (1, 1), ("ZH", 2): (1, 1), ("BE", 2): (1, 1), ("BE", 3): (2, 1),
                     ("All", 1): (1, 1), ("All", 2): (2, 2), ("All", 3): (2, 1)}


def test_rolling_estimates_are_close_to_exact_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    notices = [(r.registry_office_canton or "Unknown", r.shab_date.year * 12 + r.shab_date.month, r.company_uid)
               for r in jobs.build_publications(spark, folder).where("shab_date is not null").collect()]
    for r in jobs.rolling_notice_companies(spark, folder).collect():
        last = r.last_month.year * 12 + r.last_month.month
        inside = [uid for canton, month, uid in notices if last - 12 < month <= last and r.canton in (canton, "All")]
        exact = len(set(inside))
        assert r.publications == len(inside) and abs(r.companies - exact) <= (1 if exact < 20 else exact * 0.05)
