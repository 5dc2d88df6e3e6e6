"""Personal data in texts, and the terms that give it away.

Addresses, numbers and phone numbers are found by pattern. The words beside them
may disclose as much: a label, a name or a street that hardly ever occurs
elsewhere tells what stood there even after the value is cut. How strongly a
term reveals a value is estimated over the whole corpus: the share of the
different texts with the term in which that value stands beside it. The value a
term reveals most decides. The share must also exceed chance: a value that most texts
hold is no secret that a term could give away, so the term's pointwise mutual
information with the value has to reach ``BITS``. A term may also point to several
values, such as all numbers of one person; then the share of its occurrences beside
any value counts, against that of all words.
Terms above one threshold are generalised, those above a higher one removed,
wherever they stand, together with the values.

Everything runs as Spark SQL expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_table, row_identity, saved

#: Characters beside a value in which terms count as its context.
REACH = 40
#: Different texts that must hold a term beside one value, or different values it
#: must stand beside, before its share means anything.
SUPPORT = 3
#: Shares of a term beside protected values: generalise from the first on, remove
#: from the second on.
GENERALISE, REMOVE = 0.5, 0.9
#: Least information in bits: one says that the term doubles the chance of the value.
BITS = 1.0
#: How far an estimated number of texts may exceed the true one: six standard errors.
ESTIMATE_ERROR, ESTIMATE_SLACK = 0.05, 1.3
#: Terms that may be sent to every task (under 10 MB).
BROADCAST_TERMS = 100_000

KINDS = ("email", "ip", "card", "phone")
#: A letter run; words of one letter say nothing.
TERM = r"\p{L}{2,}+"

_LOCAL, _DOMAIN = "A-Za-z0-9._%+-", "A-Za-z0-9-"
#: Possessive runs and look-arounds keep matching linear in the text. A local
#: part begins where no such character stands before it or a match has just ended.
#: A domain ends before ``..`` and before a dot that no label follows.
_EMAIL = (
    rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@(?=[{_DOMAIN}]++\.[{_DOMAIN}])"
    rf"[{_DOMAIN}.]+?(?=\.\.|\.?(?![{_DOMAIN}.]))"
)
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"
#: Over a text in which spaces and hyphens remain only singly between digits.
_CARD = r"[0-9][0-9 -]{12,}+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

_SPANS = "array<struct<start: int, end: int, value: string>>"
_NAMED = "array<struct<kind: string, start: int, end: int>>"


def pattern_spans(text: Column, pattern: str, wanted: Callable[[Column], Column] | None = None) -> Column:
    """All (``wanted``) matches as (start, end, value): code points, end exclusive, left to right."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("hit")
    )

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("value"))
        spans = F.concat(done["spans"], F.array(span))
        if wanted is not None:
            spans = F.when(wanted(part["hit"]), spans).otherwise(done["spans"])
        return F.when(part["hit"].isNull(), done).otherwise(F.struct(end.alias("at"), spans.alias("spans")))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.aggregate(parts, nothing, step, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def added(i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    places = F.transform(F.sequence(F.lit(1), F.length(digits)), added)
    return F.aggregate(places, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def protected_spans(text: Column) -> Column:
    """Protected values as (kind, start, end, value), by kind in order and then by start."""
    single = F.regexp_replace(text, "(?<![0-9])[ -]|[ -](?![0-9])", "_")
    found = {
        "email": (F.contains(text, F.lit("@")), text, _EMAIL, lambda v: F.lit(True)),
        "ip": (
            text.rlike(r"[0-9]\.[0-9]"),
            text,
            _IP,
            lambda v: v.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
        ),
        "card": (
            text.rlike("[0-9][0-9 -]{11}[0-9]"),
            single,
            _CARD,
            lambda v: F.length(_digits(v)).between(13, 19) & _passes_luhn(v),
        ),
        "phone": (
            F.contains(text, F.lit("+")),
            text,
            _PHONE,
            lambda v: F.length(_digits(v)).between(9, 15),
        ),
    }
    lists = []
    for kind in KINDS:
        possible, where, pattern, holds = found[kind]
        spans = F.filter(pattern_spans(where, pattern), lambda s: holds(s["value"]))
        named = F.transform(spans, _named(kind))
        lists.append(F.when(possible, named).otherwise(F.array().cast(f"array<struct<kind: string, {_SPANS[13:]}")))
    return F.concat(*lists)


def _named(kind: str):
    return lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")
    )


def _contexts(found: DataFrame) -> DataFrame:
    """Whole terms beside each protected value: where they stand, and a hash of the value."""
    identity = ["row", "text_sum", "body"]
    values = found.select(*identity, F.explode("__contexts").alias("c"))
    sides = values.select(*identity, "c.value", F.explode("c.sides").alias("side"))
    terms = sides.select(*identity, "value", "side", F.explode(pattern_spans(F.col("side.text"), TERM)).alias("t"))
    start, end = F.col("side.at") + F.col("t.start"), F.col("side.at") + F.col("t.end")
    # A term that reaches the character beyond either edge may go on there.
    return terms.where((start >= F.col("side.from")) & (end <= F.col("side.to"))).select(
        *identity, "value", F.lower("t.value").alias("term"), start.alias("start")
    )


def _among(words: DataFrame, terms: DataFrame) -> DataFrame:
    """The words that are among the terms, which go to every task if they are few."""
    terms = terms.select("term")
    return words.join(F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms, "term", "left_semi")


def revealing_terms(near: DataFrame, texts: DataFrame) -> DataFrame:
    """Terms whose share beside protected values reaches the threshold, with the texts that hold them.

    ``near`` has a row for each ``term`` beside a ``value``, ``texts`` has every text as
    ``__text``. Both have ``row`` and ``text_sum`` of the row and ``body``, a hash of the text.
    """
    found = F.regexp_extract_all("__text", F.lit(TERM), 0)
    size = texts.agg(
        F.approx_count_distinct("body", ESTIMATE_ERROR).alias("bodies"), F.sum(F.size(found)).alias("words")
    ).first()
    holding = near.groupBy("value").agg((F.count_distinct("body") / F.lit(max(1, size["bodies"]))).alias("chance"))
    pairs = near.groupBy("term", "value").agg(F.count_distinct("body").alias("together")).join(holding, "value")
    # The value that the term stands beside most often; of several, the rarest.
    strongest = pairs.groupBy("term").agg(
        F.count("*").alias("values"), F.max(F.struct("together", (-F.col("chance")).alias("rarity"))).alias("best")
    ).select("term", "values", "best.together", (-F.col("best.rarity")).alias("chance"))
    places = saved(near.groupBy("term").agg(F.count_distinct("row", "text_sum", "start").alias("beside")))
    candidates = saved(
        strongest.join(places, "term").where((F.col("values") >= SUPPORT) | (F.col("together") >= SUPPORT))
    )
    every = places.agg(F.sum("beside")).first()[0] or 0
    words = texts.select("body", F.explode(found).alias("term")).withColumn("term", F.lower("term"))
    totals = _among(words, candidates).groupBy("term").agg(
        F.count("*").alias("total"), F.approx_count_distinct("body", ESTIMATE_ERROR).alias("about")
    )

    def telling(share: Column, support: str, chance: Column) -> Column:
        """The share, if it has support and exceeds chance by enough bits; else 0."""
        return F.when((F.col(support) >= SUPPORT) & (share >= chance * 2**BITS), share).otherwise(0.0)

    beside = F.least(F.col("beside") / F.col("total"), F.lit(1.0))
    any_value = telling(beside, "values", F.lit(every / max(1, size["words"] or 0)))

    def one_value(texts: Column) -> Column:
        return telling(F.least(F.col("together") / texts, F.lit(1.0)), "together", F.col("chance"))

    # Exact numbers of texts are counted only for terms that may pass: common words are in all texts.
    likely = saved(
        candidates.join(totals, "term")
        .withColumn("any_value", any_value)
        .where(F.greatest("any_value", one_value(F.col("about") / ESTIMATE_SLACK)) >= GENERALISE)
    )
    held = texts.select("row", "text_sum", "body", F.explode(F.array_distinct(found)).alias("term"))
    holders = saved(_among(held.withColumn("term", F.lower("term")), likely))
    exact = holders.groupBy("term").agg(F.count_distinct("body").alias("texts"))
    share = F.greatest("any_value", one_value(F.col("texts")))
    terms = likely.join(exact, "term").select("term", share.alias("share")).where(F.col("share") >= GENERALISE)
    return holders.join(terms, "term").select("row", "text_sum", "term", "share")


def find_private_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``key`` with ``private``: (kind, start, end) of protected values by kind and
    start, then of revealing terms (kinds ``hint`` to generalise, ``clue`` to remove).

    Code points, end exclusive. NULL and empty texts have none. Repeated rows stay.
    ``row`` and ``text_sum`` identify a row's id and text for joins.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    whole = docs.select(F.col(key).alias(key), body.alias("__text"))
    identity = [*row_identity(F.col(key), F.col("__text")), F.xxhash64("__text").alias("body")]
    texts = whole.select(*identity, "__text")

    def context(s: Column) -> Column:
        def side(first: Column, last: Column) -> Column:
            # One character more on either side shows whether a word goes on.
            at = F.greatest(first - 1, F.lit(0))
            piece = F.substring(F.col("__text"), at + 1, last + 1 - at)
            return F.struct(piece.alias("text"), at.alias("at"), first.alias("from"), last.alias("to"))

        before = side(F.greatest(s["start"] - REACH, F.lit(0)), s["start"])
        return F.struct(
            F.xxhash64(s["value"]).alias("value"), F.array(before, side(s["end"], s["end"] + REACH)).alias("sides")
        )

    spans = F.transform(
        "__found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    found = saved(
        whole.withColumn("__found", protected_spans(F.col("__text"))).select(
            key,
            *identity,
            spans.alias("__spans"),
            F.transform("__found", context).alias("__contexts"),
        )
    )
    kind = F.when(F.col("share") >= REMOVE, F.lit("clue")).otherwise(F.lit("hint"))
    marks = (
        revealing_terms(_contexts(found), texts)
        .groupBy("row", "text_sum")
        .agg(F.map_from_entries(F.collect_set(F.struct("term", kind.alias("kind")))).alias("__kinds"))
    )
    terms = pattern_spans(F.col("__text"), TERM, lambda hit: F.map_contains_key("__kinds", F.lower(hit)))
    named = F.transform(
        terms, lambda t: F.struct(F.element_at("__kinds", F.lower(t["value"])).alias("kind"), t["start"], t["end"])
    )
    extra = (
        texts.join(marks, ["row", "text_sum"])
        .select("row", "text_sum", F.array_sort(named).cast(_NAMED).alias("__extra"))
        .dropDuplicates(["row", "text_sum"])
    )
    # A term inside a protected value goes with the value.
    outside = F.filter(
        "__extra", lambda t: ~F.exists("__spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    )
    private = F.concat("__spans", F.coalesce(outside, F.array().cast(_NAMED)))
    return found.join(extra, ["row", "text_sum"], "left").select(
        key, "row", "text_sum", private.alias("private")
    )


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with private data replaced by ``[kind]`` in ``text``; clues vanish.

    A NULL text becomes empty. Overlapping spans are replaced once, by the first.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    row, text_sum = row_identity(F.col(key), body)
    own = ["__row", "__text_sum"]
    spans = find_private_data(docs, key, text).where(F.size("private") > 0)
    spans = spans.select("row", "text_sum", "private").toDF(*own, "__private").dropDuplicates(own)

    def cut(done: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "clue", F.lit("")).otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        kept = F.substring(body, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] < done["at"], done).otherwise(
            F.struct(s["end"].alias("at"), F.concat(done["out"], F.array(kept, label)).alias("out"))
        )

    by_start = F.array_sort(
        F.transform("__private", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    clean = F.aggregate(
        by_start,
        start,
        cut,
        lambda d: F.concat(F.array_join(d["out"], ""), F.substring(body, d["at"] + 1, F.length(body))),
    )
    joined = docs.withColumns(dict(zip(own, (row, text_sum), strict=True))).join(spans, own, "left")
    changed = F.when(F.col("__private").isNull(), body).otherwise(clean)
    return joined.withColumn(text, changed).drop(*own, "__private")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts of protected values by kind, and all private spans, for every document."""
    found = find_private_data(read_table(spark, root, "documents"))

    def of(kinds: tuple[str, ...]) -> Column:
        return F.filter("private", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of((kind,))).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_joined(of(KINDS)), 256).alias("base_sha256"),
        _joined(F.col("private")).alias("spans"),
    )
