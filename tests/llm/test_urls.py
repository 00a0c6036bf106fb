import re

from pyspark.sql import types as T

from tickwise.llm import urls

SCHEMA = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()), T.StructField("host", T.StringType())])


def plainly(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in urls.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_hosts_paths_and_rules(spark):
    given = ["https://WWW.a.Example.NET/en/1?x#y", "http://example.net/de", "http://a.org/fr/", "http://a.org/fr", "http://xnet/", "x://É.com", "//no", None, "",
             "a://b://c/d", "http://example.com/de/7#t/://", "http://h.net?/en/", "http://h\n.com/a\nb", "HTTP://example.com:80/de/", "://net/", "http://n.net/" + "a/" * 3000]
    rows = [(i, u, "x") for i, u in enumerate(given)] + [(None, given[0], None), (1, given[1], None)]
    out = urls.judge_pages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    for r in out:
        host, path, rule, verdict = plainly(given[r.page_id or 0])
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)
    assert urls.judge_pages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_templates_learn_from_labelled_neighbours(spark):
    rules = [(urls.BLOCK, "bad.com", f"/{s}/") for s in ("shop", "cart", "pay", "ads")] + [(urls.ALLOW, "good.com", "/a/"), (urls.BLOCK, "mixed.com", "/x/")]
    pages = [f"http://bad.com/{s}/{i}" for s in ("shop", "cart", "pay", "ads", "new") for i in range(30)]
    pages += [f"http://good.com/{s}/{i}" for s in "ab" for i in range(200)] + [f"http://mixed.com/{s}/{i}" for s in "xy" for i in range(30)]
    out = urls.judge_pages(spark.createDataFrame([(i, u, None) for i, u in enumerate(pages)], SCHEMA), rules).collect()
    verdicts = {(r.host, r.path.split("/")[1]): r.verdict for r in out}
    assert verdicts["bad.com", "new"] == urls.BLOCK  # every labelled branch beside it is blocked
    assert verdicts["mixed.com", "y"] == verdicts["good.com", "b"] == urls.ALLOW  # one blocked branch says nothing about another


def test_variable_segments_become_wildcards(spark):
    rows = [("h", f"/post/{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}/view") for i in range(60)] + [("h", "/post/12/a3.html")]
    found = {"/".join(r.segments) for r in urls.with_template(spark.createDataFrame(rows, "host string, path string")).collect()}
    assert found == {"/post/*/view", "/post/*/*.html"}
