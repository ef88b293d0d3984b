"""Identity clusters against a brute-force union-find on built rows and on the small tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from retail_spark.plans.identity import (
    MERGE_CUSTOMER_ACCOUNTS_SQL, identity_clusters, merge_accounts, merge_customer_accounts,
)
from retail_spark.sources import versioned
from retail_spark.sources.raw import CUSTOMERS, ORDER_HEADERS, Raw, conform
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    people = {}
    for cid, email, phone, last in rows:
        people.setdefault(cid, (email, phone, last))
    for cid in people:
        parent[cid] = cid
    keys = {}
    for cid, (email, phone, last) in people.items():
        if email is not None:
            keys.setdefault(("e", email.strip().lower()), []).append(cid)
        if phone is not None and last is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) == 11 and digits.startswith("1"):
                digits = digits[1:]
            keys.setdefault(("p", digits, last.strip().lower()), []).append(cid)
    for ids in keys.values():
        for other in ids[1:]:
            union(ids[0], other)
    comp = {cid: find(cid) for cid in people}
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {cid: (root, sizes[root]) for cid, root in comp.items()}


def test_transitive_links_on_built_rows(spark):
    # Made-up accounts for the test: 1-2 share an email, 2-3 a household, 4 alone, 5-6 via a +1 phone.
    rows = [(1, "A@x.com", None, "Lee"), (2, " a@x.com", "555-0101", "Lee"), (3, "c@x.com", "5550101", "lee "),
            (4, "d@x.com", "555-0101", "Other"), (5, None, "1 (212) 555-0199", "Ng"), (6, None, "212-555-0199", "NG"),
            (7, None, None, None), (3, "c@x.com", "5550101", "lee ")]
    df = spark.createDataFrame(rows, "customer_id long, email string, phone string, last_name string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got == brute_force(rows)
    assert got[3] == (1, 3) and got[6] == (5, 2) and got[7] == (7, 1)


def test_matches_brute_force_on_tables(spark, sf001):
    c = Raw(spark, sf001).customers.select("customer_id", "email", "phone", "last_name")
    rows = [tuple(r) for r in c.collect()]
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in identity_clusters(c).collect()}
    assert got == brute_force(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merged_accounts_match_reference_sql(spark, tmp_dir, folder):
    d = os.path.join(data_root(), folder)
    assert_matches_sql(merge_customer_accounts(spark, d, tmp_dir), d, MERGE_CUSTOMER_ACCOUNTS_SQL)
    moves = versioned.read_current(spark, tmp_dir, "account_map")
    gone = moves.filter("customer_id != merged_customer_id").select("customer_id")
    orders = versioned.read_current(spark, tmp_dir, "orders")
    assert not gone.isEmpty() and orders.join(gone, "customer_id").isEmpty()
    assert orders.count() == Raw(spark, d).order_headers.select("order_id").distinct().count()


def test_merged_record_takes_the_latest_known_values(spark, tmp_dir):
    # Made-up accounts: 1, 2 and 3 are one person; blank and missing emails stand alone.
    day = dt.datetime
    rows = [(1, "a@x.com", "Ann", "1 Elm", "Rome", day(2024, 1, 1)), (2, " A@X.com", "Anna", None, "Oslo", day(2024, 3, 1)),
            (3, "a@x.com", None, "3 Oak", None, day(2024, 3, 1)), (4, " ", "Bo", None, "Bern", None),
            (5, None, "Cy", None, None, None)]
    customers = conform(spark.createDataFrame(
        rows, "customer_id long, email string, first_name string, address string, city string, updated_at timestamp_ntz"),
        CUSTOMERS)
    orders = conform(spark.createDataFrame([(10, 3), (11, 1), (12, 4), (13, 99), (14, None)],
                                           "order_id long, customer_id long"), ORDER_HEADERS)
    got = merge_accounts(customers, orders, tmp_dir).select(
        "customer_id", "email", "first_name", "address", "city", "accounts", "orders")
    assert sorted(map(tuple, got.collect())) == [
        (1, " A@X.com", "Anna", "3 Oak", None, 3, 2), (4, " ", "Bo", None, "Bern", 1, 1), (5, None, "Cy", None, None, 1, 0)]
