"""Find and mask personal data, and the terms that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and checked (part values, Luhn sum, number of digits). A pattern misses
what stands around them: a name or an account word that always appears beside
the same address still tells whose it was. So it is counted over
the whole corpus which words and identifiers occur in the same texts, and a word is
disclosing when

* it comes with one identifier in several different contexts, and
* given the word, that identifier is left with little uncertainty:
  ``-log2(P(identifier | word))`` is at most ``max_bits``, where all texts with
  the word count, also those without any identifier.

Copies of a text count once. Disclosing words are masked wherever they stand.

Texts stay where they are. A first scan gives out the words of texts with identifiers
only. Most words are common among these already, which rules them out; the few that
are left are counted in a scan of the whole corpus, and what is disclosing is handed
to the last scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import shared_dir

#: Kinds of identifiers, in the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
TERM = "term"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match always starts where its digits start, which keeps long runs of digits linear.
IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
WORD = re.compile(r"\w+")

#: Words on either side of an identifier that make up its context, and the characters they are searched in.
REACH_WORDS, REACH_CHARS = 4, 80
#: Disclosing words up to which they are sent to every executor.
BROADCAST_TERMS = 100_000

Span = tuple[str, int, int, str]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free, text[start:free].lower()
        at = text.find("@", max(at + 1, free))


def identifiers(text: str) -> list[Span]:
    """Kind, start, end (in code points, end exclusive) and plain value of every identifier, in order.

    Per kind these are the leftmost matches that do not overlap; a match that
    fails its check is dropped and not tried again from a later start.
    """
    found = list(_emails(text))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m.groups()]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append(("ip", *m.span(), ".".join(parts)))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span(), digits))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span(), "+" + digits))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _context(text: str, start: int, end: int) -> str:
    before, after = WORD.findall(text, max(0, start - REACH_CHARS), start), WORD.findall(text, end, end + REACH_CHARS)
    return " ".join(before[-REACH_WORDS:] + after[:REACH_WORDS])


def _words(text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Words that are neither numbers nor part of an identifier."""
    taken, at, reached = sorted((s, e) for _, s, e, _ in spans), 0, 0
    for m in WORD.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reached, at = max(reached, taken[at][1]), at + 1
        if m.start() >= reached and not m[0].isdigit():
            yield m


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_EVIDENCE = "digest string, entities array<struct<entity:string,context:string>>, terms array<string>"


def _terms(text: str, spans: list[Span]) -> set[str]:
    """The different words of a text, in lower case, without those inside identifiers."""
    return {m[0].lower() for m in _words(text, spans)} if spans else {w.lower() for w in set(WORD.findall(text)) if not w.isdigit()}


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of texts that hold identifiers: each with the words around its first place, and all words of the text."""
    for batch in batches:
        rows = []
        for digest, text in zip(batch["digest"], batch["text"]):
            if spans := identifiers(text := text.as_py() or ""):
                first = {f"{kind}:{value}": (start, end) for kind, start, end, value in reversed(spans)}
                rows.append((digest.as_py(), [{"entity": entity, "context": _context(text, *place)} for entity, place in first.items()], list(_terms(text, spans))))
        digests, entities, terms = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch({"digest": pa.array(digests, pa.string()), "entities": pa.array(entities, pa.list_(pa.struct([("entity", pa.string()), ("context", pa.string())]))),
                               "terms": pa.array(terms, pa.list_(pa.string()))})


def _terms_of(texts: DataFrame, chosen: frozenset[str] | None) -> DataFrame:
    """Columns ``digest`` and ``term``: the chosen words, or all, that each text has."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, terms = [], []
            for digest, text in zip(batch["digest"], batch["text"]):
                text = text.as_py() or ""
                found = {w.lower() for w in set(WORD.findall(text))}
                if chosen is None or not found.isdisjoint(chosen):  # only then it matters what lies inside identifiers
                    own = _terms(text, identifiers(text))
                    own = own if chosen is None else own & chosen
                    digests += [digest.as_py()] * len(own)
                    terms += own
            yield pa.record_batch({"digest": pa.array(digests, pa.string()), "term": pa.array(terms, pa.string())})

    return texts.mapInArrow(read, "digest string, term string")


def _few(terms: DataFrame) -> frozenset[str] | None:
    """The words of a column ``term``, or None when they are too many to send to every executor."""
    found = terms.select("term").distinct().limit(BROADCAST_TERMS + 1).collect()
    return frozenset(r.term for r in found) if len(found) <= BROADCAST_TERMS else None


def disclosing_terms(texts: DataFrame, min_contexts: int = 3, max_bits: float = 0.5) -> DataFrame:
    """Pairs of an identifier and a word that gives it away (columns ``entity``, ``term``, ``bits``), from the column ``text``."""
    shared_dir(texts.sparkSession)
    named = texts.select(F.md5("text").alias("digest"), "text")
    held = named.mapInArrow(_evidence, _EVIDENCE).dropDuplicates(["digest"]).checkpoint()
    contexts = held.select("terms", F.inline("entities"))
    # a word has no more contexts with an identifier than the identifier has
    often = contexts.groupBy("entity").agg(F.count_distinct("context").alias("n")).filter(F.col("n") >= min_contexts).select("entity")
    pairs = (contexts.join(often, "entity").select("entity", "context", F.explode("terms").alias("term"))
             .groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
             .groupBy("entity", "term").agg(F.sum("n").alias("n"), F.count("*").alias("contexts")).filter(F.col("contexts") >= min_contexts))
    bits = -F.log2(F.col("n") / F.col("of_term"))

    def disclosing(counted: DataFrame, among: DataFrame) -> DataFrame:
        of_term = counted.groupBy("term").agg(F.count("*").alias("of_term"))
        return among.join(of_term, "term").select("entity", "term", "n", bits.alias("bits")).filter(F.col("bits") <= max_bits)

    # the whole corpus has a word at least as often as the texts with identifiers
    left = disclosing(held.select(F.explode("terms").alias("term")), pairs).checkpoint()
    few = _few(left)
    if few is not None and not few:
        return left.drop("n")
    everywhere = _terms_of(named, few)
    everywhere = (everywhere if few is not None else everywhere.join(left.select("term").distinct(), "term", "left_semi")).distinct()
    return disclosing(everywhere, left.drop("bits")).drop("n")


def _all_spans(text: str | None, told: frozenset[str] | set[str]) -> list[tuple[str, int, int]]:
    """Identifiers of a text, and then the places of the given words."""
    text = text or ""
    spans = identifiers(text)
    places = []
    if told and not told.isdisjoint(w.lower() for w in set(WORD.findall(text))):
        places = [(TERM, *m.span()) for m in _words(text, spans) if m[0].lower() in told]
    return [s[:3] for s in spans] + places


def _masked(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    if not spans:
        return text
    parts, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            parts += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join(parts) + text[free:]


def _scanned(documents: DataFrame, text: str, name: str, kind: str, use, min_contexts: int, max_bits: float) -> DataFrame:
    """``documents`` with the column ``name``: ``use`` of each text and its spans."""
    disclosing = disclosing_terms(documents.select(F.col(text).alias("text")), min_contexts, max_bits).checkpoint()
    few = _few(disclosing)
    as_arrow = pa.string() if kind == "string" else pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    if few is not None:
        @F.arrow_udf(kind)
        def scan(texts: pa.Array) -> pa.Array:
            return pa.array((use(t, _all_spans(t, few)) for t in (t.as_py() for t in texts)), as_arrow)

        return documents.withColumn(name, scan(F.col(text)))

    @F.arrow_udf(kind)
    def scan_with(texts: pa.Array, terms: pa.Array) -> pa.Array:
        return pa.array((use(t.as_py(), _all_spans(t.as_py(), set(own.as_py() or ()))) for t, own in zip(texts, terms)), as_arrow)

    # too many words to send to every executor: each text gets its own ones
    named = documents.select(F.md5(text).alias("digest"), F.col(text).alias("text"))
    told = _terms_of(named, None).join(disclosing.select("term").distinct(), "term", "left_semi").groupBy("digest").agg(F.collect_set("term").alias("told"))
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.md5(text).alias("digest")).join(told, "digest", "left")
    found = rows.select("row", scan_with(F.col("row")[text], F.col("told")).alias("found"))
    return found.select(*(F.col("row")[c].alias(c) for c in documents.columns if c != name), F.col("found").alias(name))


def find_spans(documents: DataFrame, text: str = "text", key: str = "doc_id", min_contexts: int = 3, max_bits: float = 0.5) -> DataFrame:
    """Every span of personal data in each text: columns ``key`` and ``spans``.

    ``spans`` is an array of (kind, start, end), ordered by start and then kind,
    disclosing words last; it is empty for null, empty and clean texts. Every
    row comes back once, also repeated rows and rows without a key.
    """
    as_rows = lambda _, spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
    return _scanned(documents.select(key, text), text, "spans", _SPANS, as_rows, min_contexts, max_bits).select(key, "spans")


def mask_personal_data(documents: DataFrame, text: str = "text", min_contexts: int = 3, max_bits: float = 0.5) -> DataFrame:
    """``documents`` with every span of personal data in the text replaced by its kind, as in ``<EMAIL>``.

    Clean, empty and null texts stay as they are, and so does every other column.
    """
    return _scanned(documents, text, text, "string", _masked, min_contexts, max_bits).select(*documents.columns)


def _listed(spans: Column) -> Column:
    place = {kind: i for i, kind in enumerate([*KINDS, TERM])}
    order = F.create_map(*[F.lit(x) for pair in place.items() for x in pair])
    rows = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of identifiers of each kind, a digest of their places, and all spans as text."""
    found = find_spans(documents.select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
