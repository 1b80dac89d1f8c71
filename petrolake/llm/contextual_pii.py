"""Personal data found by fixed patterns and by the contexts they occur in.

Fixed patterns find well-formed e-mail addresses, IP addresses, card numbers
and phone numbers. These seeds induce lexical patterns: the two words in front
of a seed. Words and values form a graph, scored in turns: a context is
trusted by the share of identifiers behind it that are trusted, and an
identifier by the contexts that lead to it. Contexts that end up with high
confidence then reveal identifiers which the fixed patterns miss, such as a
phone number without a country code or an address written with "(at)". In a
list, the words in front of the first identifier also count for the others.

Everything is built from DataFrame functions. Only the found values and their
contexts are moved between tasks, never the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.session import materialize

# Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

# Possessive repeats match the same strings as plain ones here, without
# backtracking. An address can only start at the start of its run of
# characters or where the previous match ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Shapes of identifiers that the fixed patterns may miss: addresses with a
# written-out "at", and runs of at least seven digits with separators.
LOOSE = {
    "address": r"[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9.-]*+[A-Za-z0-9]",
    "number": r"\(?[0-9](?:[\x20().:/-]{0,2}+[0-9]){6,}+",
}
FAMILY = {"email": "address", "ip": "number", "card": "number", "phone": "number"}

MARK = "\x01"
# Characters in front of a match that are searched for its context words.
CONTEXT_CHARS = 60


# Words between two identifiers of one list, at most.
LIST_WORDS = 2


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Prefix sums or maxima of an array from 0 on, by doubling strides, so long arrays stay cheap."""
    strides = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values).cast("double") + 1)).cast("int"))
    return F.aggregate(
        strides,
        values,
        lambda sums, k: F.transform(
            sums,
            lambda x, i: combine(x, F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0))),
        ),
    )


def _with_matches(df: DataFrame, text: str, patterns: dict[str, str], triggers: dict[str, str]) -> DataFrame:
    """Add, per pattern, an array of (start, end, value, before, listed) for its matches.

    Matches are the leftmost non-overlapping ones; positions count code points
    and ends are exclusive. One pass marks the matches in the text, and the
    text is split at the marks, so pieces alternate between gaps and matches.
    ``listed`` is the text in front of the list that a match continues.
    """
    pieces = {
        f"_{name}_pieces": F.when(
            F.col(text).rlike(triggers[name]), F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK, -1)
        ).otherwise(F.array(F.lit("")))
        for name, pattern in patterns.items()
    }
    df = df.withColumns(pieces)
    df = df.withColumns(
        {f"_{n}_ends": _running(F.transform(f"_{n}_pieces", lambda p: F.length(p)), lambda a, b: a + b) for n in patterns}
    )

    def opens_list(gap: Column, i: Column) -> Column:
        near = (F.length(gap) <= CONTEXT_CHARS) & (F.regexp_count(gap, F.lit(r"\p{L}[^\s]*")) <= LIST_WORDS)
        return F.when((i % 2 == 0) & ~near, i).otherwise(F.lit(0))

    # The gap in front of the first match of the list that each piece belongs to.
    df = df.withColumns({f"_{n}_heads": _running(F.transform(f"_{n}_pieces", opens_list), F.greatest) for n in patterns})

    def found(name: str) -> Column:
        parts, ends, heads = (F.col(f"_{name}_{part}") for part in ("pieces", "ends", "heads"))
        places = F.when(F.size(parts) > 1, F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2)))
        spans = F.transform(
            F.coalesce(places, F.array().cast("array<int>")),
            lambda i: F.struct(
                F.get(ends, i - 1).alias("start"),
                F.get(ends, i).alias("end"),
                F.get(parts, i).alias("value"),
                F.right(F.get(parts, i - 1), F.lit(CONTEXT_CHARS)).alias("before"),
                F.when(F.get(heads, i) < i - 1, F.right(F.get(parts, F.get(heads, i)), F.lit(CONTEXT_CHARS))).alias("listed"),
            ),
        )
        return spans

    return df.withColumns({name: found(name) for name in patterns}).drop(
        *pieces, *[f"_{n}_{part}" for n in patterns for part in ("ends", "heads")]
    )


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)),
        F.lit(0),
        lambda total, i: total
        + F.when(i % 2 == 1, F.substring(F.reverse(digits), i, F.lit(1)).cast("int")).otherwise(
            # A doubled digit counts as the sum of its own digits.
            F.get(F.array(*[F.lit(d * 2 - 9 * (d > 4)) for d in range(10)]), F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
        ),
    )
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # Leading zeros do not change a part's value.
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda p: F.coalesce(F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int"), F.lit(999)) <= 255
        )
    if kind == "card":
        return F.length(digits).between(12, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _words(gap: Column) -> Column:
    """The words of a gap; the plus sign of a number behind it is none."""
    return F.regexp_extract_all(F.rtrim(gap, F.lit("+")), F.lit(r"[^\s]+"), F.lit(0))


def _context(before: Column) -> Column:
    """The last two words in front of a match, in lower case; NULL with fewer."""
    words = _words(F.lower(before))
    return F.when(F.size(words) >= 2, F.array_join(F.slice(words, -2, 2), " "))


def score_contexts(instances: DataFrame, turns: int = 3, prior: float = 1.0) -> DataFrame:
    """Confidence of every (context, kind), from the graph of contexts and values.

    ``instances`` holds distinct (context, family, value, kind) rows; ``kind``
    is set on seeds only. In each turn a context's confidence in a kind is the
    trusted share of the distinct values behind it, with ``prior`` untrusted
    values added, so rare contexts stay doubtful; a value that is no seed
    takes the confidence of the best context leading to it.
    Returns (context, family, kind, confidence, seeds).
    """
    edges = instances.groupBy("context", "family", "value").agg(F.max("kind").alias("kind"))
    behind = edges.groupBy("context", "family").agg(F.count(F.lit(1)).alias("values"))
    seeds = edges.filter("kind is not null").groupBy("context", "family", "kind").agg(F.count(F.lit(1)).alias("seeds"))
    scored = seeds.join(behind, ["context", "family"]).withColumn(
        "confidence", F.col("seeds") / (F.col("values") + F.lit(prior))
    )
    open_values = edges.filter("kind is null").select("context", "family", "value")
    for _ in range(turns - 1):
        trusted = (
            open_values.join(scored.select("context", "family", "kind", "confidence"), ["context", "family"])
            .groupBy("family", "value", "kind")
            .agg(F.max("confidence").alias("trust"))
        )
        gained = (
            open_values.join(trusted, ["family", "value"])
            .groupBy("context", "family", "kind")
            .agg(F.sum("trust").alias("gained"))
        )
        scored = (
            seeds.join(behind, ["context", "family"])
            .join(gained, ["context", "family", "kind"], "left")
            .withColumn("confidence", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("values") + F.lit(prior)))
            .select("context", "family", "kind", "seeds", "values", "confidence")
        )
        scored = materialize(scored, "pii-contexts")
    return scored.select("context", "family", "kind", "confidence", "seeds")


def find_personal_data(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    min_confidence: float = 0.7,
    min_seeds: int = 3,
    turns: int = 3,
) -> DataFrame:
    """Spans of personal data in every text.

    Returns one row per row of ``docs``: the id, ``base`` and ``found``, each
    an array of (start, kind, end) structs in order of start, then kind as in
    ``KINDS``. ``base`` holds what the fixed patterns find, ``found`` what
    trusted contexts add: a loosely shaped identifier that overlaps no base
    span and follows a context of at least ``min_seeds`` distinct seeds and
    ``min_confidence``. NULL and empty texts have no spans; repeated rows get
    the same spans; an empty table gives an empty result.
    """
    source = docs.select(
        F.col(id_col).alias("_id"),
        F.translate(F.coalesce(F.col(text_col), F.lit("")), MARK, "\x02").alias("_text"),
    )
    has_digit = "[0-9]"
    triggers = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
    loose_triggers = {"address": r"@|[\[(]at[\])]", "number": has_digit}
    spotted = _with_matches(source, "_text", {**PATTERNS, **LOOSE}, {**triggers, **loose_triggers})

    def as_rows(column: str, kind: str | None) -> Column:
        spans = F.col(column) if kind is None else F.filter(column, lambda s: _valid(kind, s["value"]))
        return F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"),
                F.lit(KINDS.index(kind) if kind else None).cast("int").alias("kind"),
                s["end"].alias("end"),
                F.lit(FAMILY[kind] if kind else column).alias("family"),
                F.regexp_replace(F.lower(s["value"]), r"[\s()]", "").alias("value"),
                F.array_compact(F.array_distinct(F.array(_context(s["before"]), _context(s["listed"])))).alias("contexts"),
            ),
        )

    spotted = spotted.select(
        "_id",
        # Tells rows with the same id apart without carrying their text.
        F.xxhash64("_text").alias("_version"),
        F.array_sort(F.concat(*[as_rows(k, k) for k in KINDS])).alias("seeds"),
        F.concat(*[as_rows(f, None) for f in LOOSE]).alias("loose"),
    )
    spotted = spotted.withColumn(
        "loose",
        F.filter(
            "loose",
            lambda s: (F.size(s["contexts"]) > 0)
            & ~F.exists("seeds", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        ),
    )
    spotted = materialize(spotted, "pii-spans")

    with_context = [
        spotted.select(F.explode(c).alias("s")).select(F.explode("s.contexts").alias("context"), "s.family", "s.value", "s.kind")
        for c in ("seeds", "loose")
    ]
    contexts = score_contexts(reduce(DataFrame.unionByName, with_context), turns)
    # One kind per context and per span: the most trusted, then the first in order.
    trusted = (
        contexts.filter((F.col("seeds") >= min_seeds) & (F.col("confidence") >= min_confidence))
        .groupBy("context", "family")
        .agg(F.max(F.struct("confidence", -F.col("kind"))).alias("best"))
    )
    added = (
        spotted.select("_id", "_version", F.explode("loose").alias("s"))
        .select("_id", "_version", "s.start", "s.end", F.explode("s.contexts").alias("context"), "s.family")
        .join(trusted, ["context", "family"])
        .groupBy("_id", "_version", "start", "end")
        .agg((-F.max("best")["col2"]).alias("kind"))
        .groupBy("_id", "_version")
        .agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("found"))
        .withColumnsRenamed({"_id": "_of", "_version": "_of_version"})
    )
    plain = F.transform("seeds", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return spotted.join(
        added, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_version") == F.col("_of_version")), "left"
    ).select(
        F.col("_id").alias(id_col),
        plain.alias("base"),
        F.coalesce("found", F.array().cast("array<struct<start:int,kind:int,end:int>>")).alias("found"),
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
