"""Personal data: plain patterns, and identifiers found by the words next to them.

Email addresses, IP addresses, card numbers and phone numbers have forms of their
own. They are also seeds: a word that stands before or after such entities most of the
time ("phone:", "account") is a lexical pattern, and other identifier-like tokens next to
it are taken for personal data too. How far a pattern is trusted depends on the values
next to it, and the other way round, so both are scored in turns over the graph of
patterns and values. A pattern can also be trusted for values that only others found.
Words that hardly ever stand anywhere but before mixed letters and digits, with other ones
each time (``token = "..."``), name identifiers by themselves: these are seeds too.

Everything runs as DataFrame expressions. Only the tokens of interest, not the texts,
are joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.common import saved

KINDS = ("email", "ip", "card", "phone")
#: Kind of the values that only a naming word marks.
NAMED = "identifier"
_LOCAL = "A-Za-z0-9._%+-"
_LABEL = "[A-Za-z0-9-]"
#: The patterns start where an earlier start could not match, which keeps long runs linear.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@{_LABEL}++(?:\.{_LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Tokens of at least 6 letters, digits, underscores and hyphens with an early digit.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,20}[0-9])[A-Za-z0-9_-]{6,}+"
#: Characters of the words next to a value, and within how many characters such a word stands.
NAME, NEAR = r"\p{L}\p{N}_", 40
#: Matches whose places are summed up together.
PART = 256
#: Scoring ends after so many rounds without a new reliable pattern; trust and number of
#: different values that make a pattern reliable.
ROUNDS, TRUST, VALUES = 3, 0.5, 5
#: Share of a naming word's occurrences that stand before identifiers.
NAMING = 0.9
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def find(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, end, value, left, right>>``.

    Places count code points; ``end`` is exclusive. ``left`` and ``right`` are the nearest
    characters around a match, up to the matches next to it, where they end in a space.
    Places are summed up in parts, so texts with very many matches take linear time.
    """
    gaps = _once(F.split(text, pattern, -1), lambda g: F.zip_with(
        g, F.slice(g, F.lit(2), F.size(g)), lambda gap, after: F.struct(
            gap.alias("gap"), F.substring(F.concat(after, F.lit(" ")), 1, NEAR + 1).alias("right"))))
    pairs = F.zip_with(gaps, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda g, value: F.struct(
        g["gap"].alias("gap"), g["right"].alias("right"), value.alias("value")))
    empty = F.array().cast("array<struct<start:int,end:int,value:string,left:string,right:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        left = F.substring(F.concat(F.lit(" "), pair["gap"]), -NEAR - 1, NEAR + 1)
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), pair["value"].alias("value"), left.alias("left"),
            pair["right"].alias("right")))).alias("found"))

    def in_parts(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(pairs) / PART).cast("int")), lambda k: F.aggregate(
            F.filter(F.slice(pairs, k * PART + 1, PART), lambda p: p["value"].isNotNull()),
            F.struct(F.lit(0).alias("at"), empty.alias("found")), add))

    def joined(parts: Column) -> Column:
        starts = F.aggregate(parts, F.array(F.lit(0)), lambda s, p: F.concat(s, F.array(F.element_at(s, -1) + p["at"])))
        return F.flatten(F.zip_with(parts, F.slice(starts, F.lit(1), F.size(parts)), lambda p, at: F.transform(
            p["found"], lambda m: F.struct((m["start"] + at).alias("start"), (m["end"] + at).alias("end"),
                                           m["value"].alias("value"), m["left"].alias("left"),
                                           m["right"].alias("right")))))

    return _once(_once(pairs, in_parts), joined)


def _patterns(match: Column) -> Column:
    """The words next to a match in lower case, whatever punctuation is between: ``<before`` and ``>after``.

    Words that are not wholly within ``NEAR`` characters do not count.
    """
    before = F.regexp_extract(match["left"], rf"[^{NAME}]([{NAME}]++)[^{NAME}]*+$", 1)
    after = F.regexp_extract(match["right"], rf"^[^{NAME}]*+([{NAME}]++)[^{NAME}]", 1)
    return F.filter(F.array(F.concat(F.lit("<"), F.lower(before)), F.concat(F.lit(">"), F.lower(after))),
                    lambda p: F.length(p) > 1)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    parts = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(parts, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    n = F.length(_digits(value))
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(value)).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def base_spans(text: Column) -> Column:
    """All valid entities of the four kinds: ``array<struct<start, rank, kind, end, value, patterns>>``.

    ``rank`` is the place of the kind in ``KINDS``.
    """
    found = []
    for rank, kind in enumerate(KINDS):
        matches = F.filter(find(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        if kind == "email":
            matches = F.when(F.contains(text, F.lit("@")), matches).otherwise(F.slice(matches, 1, 0))
        found.append(F.transform(matches, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), m["end"].alias("end"),
            m["value"].alias("value"), _patterns(m).alias("patterns"))))
    return F.array_sort(F.concat(*found))


def reliable_patterns(marked: DataFrame, texts: DataFrame) -> DataFrame:
    """``(pattern, rank, trust)``: words next to personal data, and its usual kind.

    A pattern's trust is the summed score of the values next to it, divided by how
    often the word occurs in ``texts`` at all. A seed scores 1, another value as much
    as its most trusted pattern, whose kind it takes. Values after naming words are seeds
    of the kind ``NAMED``. Words that stand elsewhere too often to become reliable are
    left out. Frequent words are counted before the shuffle.
    """
    seeds = marked.select(F.explode("seeds").alias("s")).select("s.patterns", "s.value", "s.rank")
    others = marked.select(F.explode("others").alias("s")).select(
        "s.patterns", "s.value", F.lit(None).cast("int").alias("rank"))
    edges = saved(seeds.union(others).select(F.explode("patterns").alias("pattern"), "value", "rank")
                  .groupBy("pattern", "value").agg(F.count("*").alias("n"), F.min("rank").alias("rank")), "contexts")
    useful = edges.groupBy("pattern").agg(F.count("*").alias("values"), F.sum("n").alias("found")).filter(
        F.col("values") >= VALUES).withColumn("word", F.expr("substring(pattern, 2)"))
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{NAME}]++"), F.lit(0))).alias("word"))
    times = words.groupBy("word").agg(F.count("*").alias("times")).groupBy(
        F.lower("word").alias("word")).agg(F.sum("times").alias("times"))
    useful = saved(useful.join(times, "word").filter(F.col("found") >= TRUST * F.col("times"))
                   .select("pattern", "times"), "context-words")
    graph = saved(edges.drop("rank").join(useful, "pattern").join(
        edges.groupBy("value").agg(F.min("rank").alias("seed")), "value"), "context-graph")
    unseen = graph.filter(F.col("seed").isNull() & F.col("pattern").startswith("<") & F.col("value").rlike("[A-Za-z]"))
    naming = unseen.groupBy("pattern").agg(F.count("*").alias("values"), (F.sum("n") / F.max("times")).alias("share")).filter(
        (F.col("values") >= VALUES) & (F.col("share") >= NAMING))
    named = unseen.join(naming, "pattern", "left_semi").select("value", F.lit(len(KINDS)).alias("named")).distinct()
    graph = saved(graph.join(named, "value", "left").withColumn("seed", F.coalesce("seed", "named")).drop("named"),
                  "context-seeds")

    scores = graph.filter("seed is not null").select("value", F.lit(1.0).alias("score"), F.col("seed").alias("rank")).distinct()
    reliable = quiet = 0
    while True:
        votes = graph.join(scores, "value").groupBy("pattern", "rank").agg(
            (F.sum(F.col("n") * F.col("score")) / F.max("times")).alias("share"))
        trust = saved(votes.groupBy("pattern").agg(
            F.max_by("rank", F.struct("share", -F.col("rank"))).alias("rank"),
            F.least(F.sum("share"), F.lit(1.0)).alias("trust")), "pattern-trust")
        now = trust.filter(F.col("trust") >= TRUST).count()
        quiet = quiet + 1 if now == reliable else 0
        if quiet == ROUNDS:
            return trust.filter(F.col("trust") >= TRUST)
        reliable = now
        scores = graph.join(trust, "pattern").groupBy("value").agg(
            F.max(F.when(F.col("seed").isNotNull(), 1.0).otherwise(F.col("trust"))).alias("score"),
            F.coalesce(F.max("seed"), F.max_by("rank", F.struct("trust", -F.col("rank")))).alias("rank"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, spans)`` for every row of ``docs``.

    ``base`` lists the entities with a form of their own, ``spans`` these and the
    identifiers found by context, both as ``array<struct<start, rank, kind, end>>`` in
    order. NULL and empty texts have none. Repeated rows are returned as often as
    they occur; all count as evidence.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", "text").alias("row"))
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    marked = texts.select("doc_id", "row", base_spans(F.col("text")).alias("seeds"),
                          find(F.col("text"), IDENTIFIER).alias("tokens"))
    marked = saved(marked.select(
        "doc_id", "row", "seeds", F.transform("seeds", lambda s: s.dropFields("value", "patterns")).alias("base"),
        F.transform(F.filter("tokens", lambda t: ~F.exists("seeds", lambda b: overlaps(t, b))), lambda t: F.struct(
            t["start"].alias("start"), t["end"].alias("end"), t["value"].alias("value"),
            _patterns(t).alias("patterns"))).alias("others")), "personal-data")
    patterns = saved(reliable_patterns(marked, texts), "reliable-patterns")
    kinds = F.array(*[F.lit(k) for k in (*KINDS, NAMED)])
    found = (marked.select("row", F.explode("others").alias("o"))
             .select("row", "o.start", "o.end", F.explode("o.patterns").alias("pattern")).join(patterns, "pattern")
             .groupBy("row", "start", "end").agg(F.max_by("rank", F.struct("trust", -F.col("rank"))).alias("rank"))
             .groupBy("row").agg(F.collect_list(F.struct("start", "rank", F.get(kinds, F.col("rank")).alias("kind"), "end"))
                                 .alias("found")))
    return marked.join(found, "row", "left").select(
        "doc_id", "base", F.when(F.col("found").isNull(), F.col("base"))
        .otherwise(F.array_sort(F.concat("base", "found"))).alias("spans"))


def listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
