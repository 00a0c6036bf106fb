from pyspark.sql import functions as F

from tickwise.llm import pages, urls


def test_only_what_a_page_shows_is_its_text(spark):
    html = "<p>a<b>b</b> 1 < 2 &amp;lt;<!-- no --><SCRIPT>var t='</p>'</SCRIPT ><style>p{}</style>c<script>never closed"
    assert spark.range(1).select(pages.visible_text(F.lit(html))).first()[0].split() == ["a", "b", "1", "<", "2", "&lt;", "c"]


# The texts and pages below are made up for this test.
def test_bad_templates_are_blocked_without_a_rule(spark):
    text = lambda i, bad: f"some words number{i} about thing{i % 7} " + ("utter garbage" if bad else "kindly put")
    docs = spark.createDataFrame([(i, text(i, i % 4 == 0)) for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    given = [(f"http://{host}/{part}/{i}", f"<html><p>{text(i, bad)}</p></html>") for host, part, bad in
             (("spam.example.org", "en", True), ("mixed.example.org", "en", True), ("mixed.example.org", "es", False), ("good.example.com", "en", False)) for i in range(40)]
    given += [("http://spam.example.org/en/900", None), ("http://good.example.com/en/900", f"<p>{text(1, True)}</p>"), ("http://spam.example.org/fr/1", "<p>utter garbage</p>")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(given)], "page_id long, url string, html string")
    out = urls.judge_pages(pages.with_text_verdict(table, docs, labels)).collect()
    assert len(out) == len(given)
    verdicts = {(r.host.split(".")[0], r.path.split("/")[1]): set() for r in out}
    for r in out:
        verdicts[r.host.split(".")[0], r.path.split("/")[1]].add(r.verdict)
    assert verdicts == {("spam", "en"): {urls.BLOCK}, ("mixed", "en"): {urls.BLOCK}, ("mixed", "es"): {urls.ALLOW}, ("good", "en"): {urls.ALLOW}, ("spam", "fr"): {urls.ALLOW}}
    unlabelled = pages.with_text_verdict(table, docs, labels.limit(0))
    assert unlabelled.filter("bad IS NOT NULL").count() == 0
