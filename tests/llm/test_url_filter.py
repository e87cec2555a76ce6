from clickcredit.llm.url_filter import judge_urls, split_url
from clickcredit.sources.tables import read_table


def judged(spark, urls):
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    return [(r["rule"], r["verdict"]) for r in rows]


def test_hosts_and_paths():
    assert split_url("http://A.B.org/X/y?q#z") == ("a.b.org", "/X/y")
    assert split_url("http://a.org?x=/y") == ("a.org", "")
    assert split_url("http://É.Org#t") == ("É.org", "")
    assert split_url("a.org/x") == split_url(None) == split_url("") == ("", "")


def test_longest_rule_wins_over_subdomains(spark):
    urls = ["http://x.org/a", "http://www.example.org/es/1", "http://example.org/en/12", "http://example.org/en/2", "http://notexample.org/es/1", "http://b.com/de/", "http://casino.com/fr/", "http://x.org"]
    assert judged(spark, urls) == [
        ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"),
        ("org/", "allow"), ("com/de/", "block"), ("com/fr/", "allow"), (None, "allow"),
    ]


def test_vocabulary_needs_one_strict_or_two_soft_terms(spark):
    urls = ["http://my-casino.net/", "http://casinos.net/", "http://free-bets.net/", "http://free-free.net/free", "http://free.net/x?bets", "http://FREE.net/Bonus", None, "", "casino", "casinos"]
    assert [v for _, v in judged(spark, urls)] == ["block", "allow", "block", "allow", "block", "block", "allow", "allow", "block", "allow"]


def test_vocabulary_reads_the_whole_address(spark):
    urls = ["http://x.net/search?q=porn", "http://x.net/#casino", "casino.net/xxx", "http://x.net/search?q=port", "http://x.org/search?q=porn"]
    assert judged(spark, urls) == [(None, "block"), (None, "block"), (None, "block"), (None, "allow"), ("org/", "allow")]


def test_advertising_and_tracking_hosts_are_blocked(spark):
    urls = ["https://m.ads-track.example.com/en/1", "http://adserver.example.net/banner/2", "http://click.tracker.net/", "http://track.example.net/", "http://roads-tracks.net/", "http://ads.net/ads"]
    assert [v for _, v in judged(spark, urls)] == ["block", "block", "block", "allow", "allow", "allow"]


def test_every_page_gets_one_verdict(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.01", "pages").withColumnRenamed("html", "verdict")
    found = judge_urls(pages)
    assert found.count() == pages.count()
    assert judge_urls(pages.limit(0)).count() == 0
