"""Personal data in texts: written patterns first, then what stands in the same contexts.

Emails, IP addresses, card and phone numbers are found by pattern and check. They are the
seeds of a graph between contexts (the two words before an identifier) and
identifiers. Contexts are scored by the identifiers they introduce and identifiers by their
contexts, in turn. Contexts that end up trusted mark identifiers that no pattern knows, and
these are seeds for further contexts.
Everything runs as built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.stages import stored

#: Kind, a character that its texts contain, and its pattern. Runs are matched possessively and begun only at their start,
#: or where the last match ended, so that long runs take linear time.
KINDS = (
    ("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", ".", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"),
    ("card", "", r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]"),
)
#: Words with digits that a context may mark: at least six characters, three of them digits.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{6,}+"
CONTEXT_CHARS = 48
ROUNDS, LEAST_SEEDS, TRUSTED = 3, 3, 0.8
_NO_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
#: Matches that are added up, and cut out, at once in a long text.
SUM_ITEMS, CUT_ITEMS = 64, 512


def _luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column, length: int) -> Column:
    """``items`` in blocks of ``length``. Each slice reads the whole array that it is taken from, so large blocks are cut out first."""
    def cut(part: Column, size: int) -> Column:
        return _with(part, lambda x: F.transform(F.sequence(F.lit(0), F.floor(F.size(x) / size).cast("int")), lambda k: F.slice(x, k * size + 1, size)))

    return F.flatten(F.transform(cut(items, 128 * length), lambda part: cut(part, length)))


def _running(numbers: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running totals of ``numbers`` under ``add``, such as a sum or a maximum, from 0. Each step copies the totals so far, so blocks are
    added up by themselves first, and then their last totals: texts can have very many matches."""
    def totals(part: Column) -> Column:
        return F.slice(F.aggregate(part, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(add(F.element_at(done, -1), x)))), 2, F.size(part))

    def moved(blocks: Column, before: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda part, k: F.transform(part, lambda x: add(F.coalesce(F.get(before, k - 1), F.lit(0)), x))))

    return _with(F.transform(_blocks(numbers, SUM_ITEMS), totals), lambda blocks: _with(
        totals(F.transform(blocks, lambda part: F.coalesce(F.get(part, F.size(part) - 1), F.lit(0)))), lambda before: moved(blocks, before)))


def _cuttings(text: Column, places: Column) -> Column:
    """The parts of ``text`` from ``begin`` to ``end`` of each place, in ascending order. Finding a place takes as long as the text before
    it, so each block first takes its own stretch of the text."""
    def cut(part: Column) -> Column:
        begin = F.get(part, F.lit(0))["begin"]
        return _with(F.substring(text, begin + 1, F.element_at(part, -1)["end"] - begin),
                     lambda stretch: F.transform(part, lambda x: F.substring(stretch, x["begin"] - begin + 1, x["end"] - x["begin"])))

    return F.flatten(F.transform(F.filter(_blocks(places, CUT_ITEMS), lambda part: F.size(part) > 0), cut))


def _spans(text: Column, kind: str, rank: int, sign: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places, from the lengths of the matches and of what lies between them."""
    def placed(pieces: Column) -> Column:
        ends = _running(F.transform(pieces, lambda x: F.length(x["before"]) + F.length(x["value"])), lambda a, b: a + b)
        return F.transform(F.arrays_zip(pieces.alias("piece"), ends.alias("end")), lambda x: F.struct(
            (x["end"] - F.length(x["piece"]["value"])).alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind"), x["piece"]["value"].alias("value")))

    values, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    found = _with(F.arrays_zip(values.alias("value"), F.slice(between, 1, F.greatest(F.size(between) - 1, F.lit(0))).alias("before")), placed)
    return F.when(text.contains(sign) if sign else text.rlike("[0-9]"), found).otherwise(F.array().cast(_NO_SPANS))


def known_spans(text: Column) -> Column:
    """Valid spans of the four known kinds by start, then kind; a match that fails its check is dropped, not tried again."""
    def valid(rank: int, kind: str, sign: str, pattern: str) -> Column:
        return F.filter(_spans(text, kind, rank, sign, pattern), lambda x: _valid(kind, x["value"]))

    return F.array_sort(F.concat(*[valid(k, *kind) for k, kind in enumerate(KINDS)]))


def _with_context(text: Column, spans: Column) -> Column:
    """Spans with the two words before them, in lower case; null if there are fewer."""
    before = _cuttings(text, F.transform(spans, lambda x: F.struct(F.greatest(x["start"] - CONTEXT_CHARS, F.lit(0)).alias("begin"), x["start"].alias("end"))))
    return F.transform(F.arrays_zip(spans.alias("span"), before.alias("before")), lambda x: x["span"].withField(
        "context", F.nullif(F.lower(F.regexp_extract(x["before"], r"(?:^|\s)(\S+\s+\S+)\s+$", 1)), F.lit(""))))


def _apart(others: Column, known: Column) -> Column:
    """Those of ``others`` that overlap no known span. Neither these nor those before them may reach into it, nor it into the next one."""
    is_known = lambda x: x["rank"] < len(KINDS)

    def free(spans: Column) -> Column:
        reach = _running(F.transform(spans, lambda x: F.when(is_known(x), x["end"]).otherwise(0)), F.greatest)
        rows = F.arrays_zip(spans.alias("span"), reach.alias("reach"), F.slice(spans, 2, F.greatest(F.size(spans), F.lit(1))).alias("next"))
        return F.filter(rows, lambda x: ~is_known(x["span"]) & (x["reach"] <= x["span"]["start"])
                        & ~F.coalesce(is_known(x["next"]) & (x["next"]["start"] < x["span"]["end"]), F.lit(False)))

    return F.transform(_with(F.array_sort(F.concat(known, others)), free), lambda x: x["span"])


def _trusted(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """The contexts that introduce at least ``LEAST_SEEDS`` of the ``seeds`` (value) and hardly anything else."""
    edges = edges.join(seeds.withColumn("seed", F.lit(1.0)), "value", "left").fillna(0.0, "seed")
    worth = edges.groupBy("context").agg(F.sum("seed").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS).select("context")
    edges = stored(edges.join(worth, "context"), "contexts")
    scores = edges.groupBy("value").agg(F.max("seed").alias("score"))
    trust = lambda: edges.join(scores, "value").groupBy("context").agg((F.sum("score") / (F.count("*") + 0.5)).alias("trust"))
    for _ in range(ROUNDS):
        scores = stored(edges.join(trust(), "context").groupBy("value").agg(F.greatest(F.max("seed"), F.avg("trust")).alias("score")), "scores")
    return trust().where(F.col("trust") >= TRUSTED).select("context")


def _discovered(rows: DataFrame) -> DataFrame:
    """(key, extra) with the identifiers that trusted contexts mark; ``rows`` has key, known and others (spans with contexts).

    What trusted contexts introduce joins the seeds, until no further context becomes trusted. None is lost on the way,
    as all that a trusted context introduces are seeds from then on."""
    places = lambda name: rows.select("key", F.explode(name).alias("x")).select("key", "x.*").where("context is not null")
    pairs = lambda name: places(name).select("context", "value")
    edges = stored(pairs("known").unionByName(pairs("others")).distinct(), "edges")
    known = pairs("known").select("value").distinct()
    trusted, before = stored(_trusted(edges, known), "trusted"), 0
    while (count := trusted.count()) > before:
        seeds = known.unionByName(edges.join(trusted, "context", "left_semi").select("value")).distinct()
        trusted, before = stored(_trusted(edges, seeds), "trusted"), count
    return (places("others").join(trusted, "context").select("key", F.struct("start", "rank", "end", "kind", "value").alias("x")).distinct()
            .groupBy("key").agg(F.collect_list("x").alias("extra")))


def _analysed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    others = _spans(text, "id", len(KINDS), "", IDENTIFIER)
    # The one-row generators keep the optimizer from copying a search into every expression that uses its result.
    found = F.inline(F.array(F.struct(text.alias("text"), known_spans(text).alias("places"), others.alias("words"))))
    rows = docs.select("id", F.xxhash64(F.lit(0), text).alias("key"), found)
    numbered = F.filter("words", lambda x: F.length(F.regexp_replace(x["value"], "[^0-9]", "")) >= 3)
    rows = rows.select("id", "key", "text", "places", F.explode(F.array(_apart(numbered, F.col("places")))).alias("free"))
    return rows.select("id", "key", _with_context(F.col("text"), F.col("places")).alias("known"), _with_context(F.col("text"), F.col("free")).alias("others"))


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with the spans, sorted by start, replaced by their kinds; spans that overlap are replaced together, by the first one's kind."""
    def cuts(found: Column) -> Column:
        reach = _running(F.transform(found, lambda x: x["end"]), F.greatest)
        rows = F.arrays_zip(found.alias("span"), F.slice(F.concat(F.array(F.lit(0)), reach), 1, F.size(found)).alias("begin"))
        return F.transform(F.filter(rows, lambda x: x["span"]["start"] >= x["begin"]),
                           lambda x: F.struct(x["begin"].alias("begin"), x["span"]["start"].alias("end"), x["span"]["kind"].alias("kind")))

    def joined(found: Column, places: Column) -> Column:
        pieces = F.transform(F.arrays_zip(places.alias("place"), _cuttings(text, places).alias("before")), lambda x: F.concat(x["before"], F.lit("<"), x["place"]["kind"], F.lit(">")))
        rest = F.coalesce(F.array_max(F.transform(found, lambda x: x["end"])), F.lit(0))
        return F.concat(F.array_join(pieces, ""), F.substring(text, rest + 1, F.length(text)))

    return _with(spans, lambda found: _with(cuts(found), lambda places: joined(found, places)))


def _searched(docs: DataFrame) -> DataFrame:
    """(id, key, known, spans) for each row of ``docs`` (id, text). What contexts add is stored first, so that Spark sees its size before it joins the texts."""
    rows = stored(_analysed(docs), "private")
    found = stored(_discovered(rows), "discovered")
    plain = F.transform("known", lambda x: x.dropFields("context"))
    extra = F.coalesce("extra", F.array().cast(_NO_SPANS))
    return rows.join(found, "key", "left").select("id", "key", plain.alias("known"), F.array_sort(F.concat(plain, extra)).alias("spans"))


def find_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, key, known, spans) for each row of ``docs``.

    ``known`` are the pattern spans and ``spans`` these and the discovered ones (kind ``id``), as structs with
    start, end (exclusive, in code points), kind and value, by start and then kind. A context is trusted if it introduces
    at least ``LEAST_SEEDS`` different values that are known or were discovered before, and hardly anything else. ``key`` is a hash
    of the text. Null texts are empty.
    """
    return _searched(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))


def mask_private(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, such as ``<email>``; spans that overlap are replaced together, by the first one's kind. Other columns, and null texts, stay as they are."""
    # Whole rows go through the search in place of ids, so that each text is searched once.
    found = _searched(docs.select(F.struct("*").alias("id"), F.col(text_col).alias("text")))
    text = F.col("id")[text_col]
    masked = F.when(text.isNotNull(), _masked(text, F.col("spans")))
    return found.select(*[(masked if name == text_col else F.col("id")[name]).alias(name) for name in docs.columns])


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def count_kinds(spans: Column) -> list[Column]:
    """One count column ``n_<kind>`` for each known kind."""
    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [count(kind) for kind, _, _ in KINDS]

