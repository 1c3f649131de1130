"""Find personal data in texts.

Patterns of form find e-mail addresses, IP addresses, card and phone numbers.
These are the seeds of a search for identifiers of another form: the words before
seeds become lexical patterns, patterns are scored by how much of what follows
them is known, and what follows trusted patterns becomes known in turn. After a
few rounds, identifiers that trusted patterns name are reported too.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut_lineage, read_table

KINDS = ("email", "ip", "card", "phone")

#: Forms of each kind. Runs are taken whole and looked at from their first
#: character only, so long runs cost no more than their length.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every text with a match has.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: Other possible identifiers: a word with a digit or an at sign, written out or
#: not, and further groups of digits after single blanks. What a sentence adds at
#: the end is left out. The scores of patterns decide which of them count.
CANDIDATE = (
    r"(?<!\S)(?=\S*(?:[0-9@]|[(\[]at[)\]]))\S*[^\s.,;:!?]"
    r"(?:\x20(?=[0-9().+/-]*[0-9])[0-9().+/-]*[0-9)](?=[.,;:!?]*(?:\s|$)))*+"
)

#: Characters before a span in which its pattern, the last two words, is sought.
CONTEXT = 48
#: How often scores pass between patterns and identifiers.
ROUNDS = 3
#: A pattern counts once this many different known identifiers followed it, and
#: is trusted if they are this share of all that followed it.
SUPPORT, TRUST = 5, 0.8

SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


#: Matches are placed in blocks of this many, and blocks then in the text, since
#: every step of a running sum copies the list that it adds to.
BLOCK = 512


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def located(text: Column, form: str) -> Column:
    """All matches of ``form``, with start and end in code points and the text
    shortly before, which may hold earlier matches."""
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    gaps = F.slice(F.split(text, form, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(SPAN).alias("spans"))

    def step(acc, pair):
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        before = F.right(F.concat(acc["tail"], pair["gap"]), F.lit(CONTEXT))
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
        return F.struct(
            end.alias("at"),
            F.right(F.concat(before, pair["value"]), F.lit(CONTEXT)).alias("tail"),
            F.concat(acc["spans"], F.array(span)).alias("spans"),
        )

    def moved(block, by):
        return F.transform(
            block["spans"],
            lambda s: F.struct((s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["value"], s["before"]),
        )

    def placed(blocks):
        starts = F.aggregate(
            blocks, F.array(F.lit(0)), lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + b["at"]))
        )
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), moved))

    def in_blocks(all_pairs):
        # The last match of the block before is the context that a block starts with.
        firsts = F.sequence(F.lit(0), F.floor((F.size(all_pairs) - 1) / BLOCK).cast("int"))

        def block(i):
            last = F.when(i == 0, "").otherwise(F.right(F.get(all_pairs, i * BLOCK - 1)["value"], F.lit(CONTEXT)))
            return F.aggregate(F.slice(all_pairs, i * BLOCK + 1, F.lit(BLOCK)), begin.withField("tail", last), step)

        return F.transform(firsts, block)

    return F.when(F.size(found) == 0, F.array().cast(SPAN)).otherwise(
        _let(pairs, lambda p: _let(in_blocks(p), placed))
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The card numbers' check: from the right, every second digit doubled."""

    def add(total, i):
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """What a match must meet besides its form."""
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "")
        fits = lambda p: (F.length(part(p)) <= 3) & (F.left(part(p), F.lit(3)).cast("int") <= 255)
        return F.forall(F.split(value, r"\."), fits)
    digits = _digits(value)
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def seeds(text: Column, kind: str) -> Column:
    """Valid matches of a kind, leftmost first; invalid ones are not retried."""
    found = F.filter(located(text, FORMS[kind]), lambda s: valid(kind, s["value"]))
    if kind in NEEDS:
        return F.when(F.contains(text, F.lit(NEEDS[kind])), found).otherwise(F.array().cast(SPAN))
    return found


def _pattern(before: Column) -> Column:
    """The last two words before a span, in lower case, digits as 0."""
    words = F.regexp_extract(before, r"(\S+(?:\s+\S+)?)\s*$", 1)
    return F.regexp_replace(F.regexp_replace(F.lower(words), "[0-9]", "0"), r"\s+", " ")


def discover(spans: DataFrame, rounds: int = ROUNDS, support: int = SUPPORT, trust: float = TRUST) -> DataFrame:
    """(value, kind) of identifiers that trusted patterns name.

    ``spans`` has value, kind (null where unknown) and before. Patterns and
    values form a graph; scores pass from known values to patterns and back.
    """
    links = cut_lineage(
        spans.select(_pattern(F.col("before")).alias("pattern"), "value", "kind").where("pattern <> ''").distinct()
    )
    sizes = links.groupBy("pattern").agg(F.count("*").alias("followers"))
    sown = links.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    known, found = sown, None
    for _ in range(rounds):
        patterns = (
            links.select("pattern", "value")
            .join(known, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("score"), F.count("*").alias("support"))
            .where(F.col("support") >= support)
            .join(sizes, "pattern")
            .select("pattern", "kind", (F.col("score") / F.col("followers")).alias("trust"))
            .where(F.col("trust") >= trust)
        )
        # Several patterns for one value: it is wrong only if all are.
        doubt = F.exp(F.sum(F.log(1.0001 - F.col("trust"))))
        found = cut_lineage(
            links.where("kind is null")
            .select("pattern", "value")
            .join(patterns, "pattern")
            .groupBy("value", "kind")
            .agg(F.greatest(F.lit(0.0), 1 - doubt).alias("score"))
        )
        known = sown.unionByName(found)
    return found.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, ``base`` (spans found by form) and
    ``spans`` (those and the discovered ones), both as arrays of (kind, start,
    end), kind being a place in ``KINDS``, in that order. A null text counts as
    empty and has none. Repeated rows get the same result each."""
    text = F.coalesce("text", F.lit(""))
    found = cut_lineage(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            *(seeds(text, kind).alias(f"of_{kind}") for kind in KINDS),
            located(text, CANDIDATE).alias("others"),
        )
    )
    placed = lambda k, name: F.transform(name, lambda s: F.struct(F.lit(k).alias("kind"), s["start"], s["end"]))
    base = F.concat(*(placed(k, f"of_{kind}") for k, kind in enumerate(KINDS)))
    listed = [
        found.select("row", F.lit(k).alias("kind"), F.inline(f"of_{kind}")) for k, kind in enumerate(KINDS)
    ]
    outside = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    others = found.withColumn("base", base).select(
        "row", F.lit(None).cast("int").alias("kind"), F.inline(F.filter("others", outside))
    )
    names = discover(reduce(DataFrame.unionByName, [*listed, others]))
    more = (
        others.drop("kind")
        .join(names, "value")
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    )
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return found.join(more, "row", "left").select(
        "doc_id", base.alias("base"), F.array_sort(F.concat(base, F.coalesce("more", none))).alias("spans")
    )


def _listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    name = lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])
    return F.array_join(F.transform(spans, name), ",")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List the personal data in every document of the corpus."""
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)),
        F.sha2(_listed("base"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )
