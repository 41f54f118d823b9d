"""Host reputations learnt from made-up page outcomes."""

from __future__ import annotations

from pyspark.sql import functions as F

from txnrisk.llm import host_reputation


def test_suffixes_and_domains(spark):
    hosts = ["a.b.example.co.uk", "example.co.uk", "co.uk", "www.example.com", "com", "", "x.co.com", "a.or.jp"]
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select(
        host_reputation.public_suffix(F.col("host")), host_reputation.registered_domain(F.col("host")))
    assert [tuple(r) for r in rows.collect()] == [
        ("co.uk", "example.co.uk"), ("co.uk", "example.co.uk"), ("co.uk", "co.uk"), ("com", "example.com"), ("com", "com"), ("", ""),
        ("com", "co.com"), ("or.jp", "a.or.jp")]


def test_poor_hosts_are_blocked_and_little_known_ones_spared(spark):
    outcomes = [(f"h{i}.good{i % 5}.com", True) for i in range(40) for _ in range(9)]
    outcomes += [("spam.net", False)] * 60 + [("new.com", False)] + [(f"s{i}.farm.co.uk", False) for i in range(12) for _ in range(6)]
    pages = [(i, f"http://{host}/") for i, host in enumerate(["spam.net", "new.com", "h1.good1.com", "unseen.farm.co.uk", "other.co.uk", "nowhere.io"])]
    pages.append((6, None))
    judged = host_reputation.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules=(),
                                        outcomes=spark.createDataFrame(outcomes, "host string, good boolean"))
    found = {r["page_id"]: r for r in judged.collect()}
    assert [found[i]["verdict"] for i in (0, 1, 2, 3)] == ["block", "allow", "allow", "block"]
    assert found[5]["verdict"] == found[6]["verdict"] == "allow" and found[4]["good_share"] < found[5]["good_share"]


def test_priors_weigh_more_where_groups_agree_with_their_parent(spark):
    groups = lambda rows: spark.createDataFrame(rows, "n long, k long, parent double")
    agreeing = host_reputation._prior_weight(groups([(100, 10, 0.1), (100, 90, 0.9), (100, 11, 0.1)]))
    differing = host_reputation._prior_weight(groups([(100, 90, 0.1), (100, 10, 0.9), (100, 50, 0.1)]))
    assert differing == 1.0 and agreeing > 100
