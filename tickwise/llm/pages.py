"""Tell from the text of web pages which of them are toxic or poor.

The words of a text, and the marks that its words end with, that differ most between
good and bad texts go into a logistic regression. It is fitted on a bounded sample
of labelled documents and applied to what a page shows. All of it runs in built-in functions and Spark's own learner.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.quality import FITTED, HEADS, SAMPLE_ROWS, labelled_documents

#: Scripts, styles, comments and tags; what is never closed reaches to the end.
HIDDEN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|</?[a-z!][^<>]*>?"


def visible_text(html: Column) -> Column:
    """The text between the tags of a page."""
    text = F.regexp_replace(html, HIDDEN, " ")
    for name, char in (("nbsp", " "), ("lt", "<"), ("gt", ">"), ("quot", '"'), ("#39", "'"), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(char))
    return text


def _features(text: Column) -> Column:
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    marks = F.transform(words, lambda w: F.concat(F.lit(" "), F.regexp_extract(w, r"[^\p{L}\p{N}]{1,3}$", 0)))
    return F.array_distinct(F.concat(words, marks))


def with_text_verdict(pages: DataFrame, documents: DataFrame, labels: DataFrame, limit: float = 0.3, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``pages`` with ``bad``: whether the page's text is toxic or poor with a probability above ``limit``.

    It is null for pages without text, and for all pages when the labelled
    documents don't show both good and bad texts.
    """
    known = labelled_documents(documents.select("doc_id", "text"), labels, sample_rows)
    known = known.select(*HEADS, F.greatest(*HEADS).cast("double").alias("label"), _features(F.col("text")).alias("_words")).persist()
    seen = known.agg(F.count("*").alias("n"), F.sum("label").alias("bad"), *[F.avg(h).alias(h) for h in HEADS]).first()
    if not 0 < (seen.bad or 0) < seen.n:
        known.unpersist()
        return pages.withColumn("bad", F.lit(None).cast("boolean"))
    counted = known.select(*HEADS, F.explode("_words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), *[F.sum(h).alias(h) for h in HEADS]).filter("n >= 5").persist()
    differs = lambda h: F.abs(F.col(h) - F.col("n") * seen[h]) / F.sqrt("n")
    telling = F.lit(sorted({r.word for h in HEADS for r in counted.orderBy(differs(h).desc(), "word").limit(FITTED).collect()}) or [""])
    counted.unpersist()
    hashed = HashingTF(inputCol="_words", outputCol="_hashed", numFeatures=1 << 18, binary=True)
    model = LogisticRegression(featuresCol="_hashed", probabilityCol="_probability", rawPredictionCol="", predictionCol="", regParam=1 / seen.n, standardization=False).fit(
        hashed.transform(known.withColumn("_words", F.array_intersect("_words", telling))))
    known.unpersist()
    words = pages.withColumn("_words", _features(F.coalesce(visible_text(F.col("html")), F.lit(""))))
    judged = model.transform(hashed.transform(words.withColumns({"_any": F.size("_words") > 0, "_words": F.array_intersect("_words", telling)})))
    return judged.withColumn("bad", F.when(F.col("_any"), vector_to_array("_probability")[1] > limit)).select(*pages.columns, "bad")
