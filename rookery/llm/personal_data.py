"""Finding and masking personal data, with SQL functions only.

Fixed expressions find e-mail addresses, IP addresses, card and phone numbers. These *seeds* teach
in which words personal data is wrapped ("call me at _"), and such *patterns* then reveal
identifiers that no expression knows, which teach further patterns (after Riloff and Jones, 1999).
Everything works in time linear in the text, and offsets count code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    expr,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from rookery.llm.frames import (
    DOC_KEY,
    doc_key_columns,
    temp_column_name,
    join_doc_results,
)
from rookery.plans.checkpoints import materialize
from rookery.plans.skew import HotKeys, skew_join

LEARNED_KIND = "learned"

# The seed expressions. Look-behinds and possessive quantifiers change no match; they keep a long
# run of digits or letters from costing quadratic time or overflowing the stack.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_SEED_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SEED_KINDS = tuple(_SEED_PATTERNS)
KINDS = (*SEED_KINDS, LEARNED_KIND)

# What could be an identifier: a word with a digit or an @ in it, with the groups of digits after
# it.
_IDENTIFIER_CHAR = r"(?:[A-Za-z0-9]|[._%+/@-](?=[A-Za-z0-9]))"
_IDENTIFIER_PATTERN = (
    r"(?<![A-Za-z0-9._%+/@-])(?=[A-Za-z._%+/-]*+[0-9@])"
    rf"(?:{_IDENTIFIER_CHAR}|(?<=[0-9])[\x20()]{{1,2}}(?=[0-9]))++"
)
_CONTEXT_CHARS = 48
# A pattern starts with this many imagined counter-examples, so a few lucky cases do not convince.
_CONFIDENCE_SMOOTHING = 2
# What a discovered identifier counts for, beside the confidence of the pattern that found it.
_DECAY = 0.95


def find_personal_data(docs: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Add `spans`: `(kind, start, end)` with exclusive ends, by start and then in `KINDS` order.

    Seeds are matched leftmost and without overlap within each kind. An IP address needs parts up to
    255, a card 14 to 19 digits that pass the Luhn check, and a phone number 10 to 15 digits; a
    match that fails is dropped. A `learned` span touches no seed. It has an @ or five digits, and
    stands in a pattern that reaches `min_confidence`: its distinct identifiers are known personal
    data either mostly, or far more often than those of the rest of the corpus.

    A null or empty text has no spans. Copies of a text, like repeated rows, get equal spans and add
    no evidence. A null `doc_id` is treated like any other. An empty table gives no rows.
    """
    name = temp_column_name()
    none = F.array().cast("array<struct<kind: string, start: long, end: long>>")
    found = join_doc_results(docs, _find_spans_per_doc(docs, min_confidence), name)
    return found.withColumn("spans", coalesce(col(name)["spans"], none)).drop(name)


def mask_personal_data(docs: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """Replace what `find_personal_data` finds with marks like `<EMAIL>`; no column is added.

    Overlapping spans become one mark, that of the first. Other texts stay exactly as they are.
    """
    name = temp_column_name()
    spans = col(name)["spans"]
    masked = when(spans.isNotNull(), _masked(col("text"), spans)).otherwise(col("text"))
    found = join_doc_results(docs, _find_spans_per_doc(docs, min_confidence), name)
    return found.withColumn("text", masked).drop(name)


def learn_patterns(docs: DataFrame, min_confidence: float = 0.8) -> DataFrame:
    """`(pattern, confidence, round)`: the contexts that `find_personal_data` comes to trust."""
    return _bootstrap_patterns(
        _explode_pattern_occurrences(_extract_mentions(docs)), min_confidence
    )


def _find_spans_per_doc(docs: DataFrame, min_confidence: float) -> DataFrame:
    mentions = _extract_mentions(docs)
    occurrences = _explode_pattern_occurrences(mentions)
    trusted = _bootstrap_patterns(occurrences, min_confidence)
    learned = skew_join(
        occurrences.filter("NOT is_seed"), trusted, "pattern", "left_semi"
    )
    learned = learned.select(
        *DOC_KEY, "start", lit(KINDS.index(LEARNED_KIND)).alias("kind"), "end"
    )
    spans = mentions.selectExpr(*DOC_KEY, "inline(seeds)").unionByName(learned)
    ordered = sort_array(collect_set(struct("start", "kind", "end")))

    def named(span: Column) -> Column:
        kind = get(lit(list(KINDS)), span["kind"])
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return spans.groupBy(*DOC_KEY).agg(transform(ordered, named).alias("spans"))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Per document that may have any, its `seeds` and its identifier-like `candidates`."""
    text = col("text")

    def seeds(kind: str) -> Column:
        def span(match: Column) -> Column:
            number = lit(KINDS.index(kind)).alias("kind")
            return struct(
                match["start"].alias("start"), number, match["end"].alias("end")
            )

        valid = F.filter(
            _extract_regex_matches(text, _SEED_PATTERNS[kind]),
            lambda m: _is_valid(kind, m["value"]),
        )
        return transform(valid, span)

    def could_identify(match: Column) -> Column:
        return match["value"].contains("@") | (
            length(_extract_digits(match["value"])) >= 5
        )

    return materialize(
        docs.filter(text.rlike("[0-9@]")).select(
            *doc_key_columns(),
            concat(*map(seeds, SEED_KINDS)).alias("seeds"),
            F.filter(
                _extract_regex_matches(text, _IDENTIFIER_PATTERN), could_identify
            ).alias("candidates"),
        )
    )


def _explode_pattern_occurrences(mentions: DataFrame) -> DataFrame:
    """One row for each candidate and each pattern that it stands in, with `is_seed`."""

    def event(at: Column, is_start: bool, is_seed: bool) -> Column:
        return struct(
            at.alias("at"), lit(is_start).alias("opens"), lit(is_seed).alias("seed")
        )

    def seeds_passed(bound: str, seed_bound: str) -> Column:
        """Per candidate, the seeds whose `seed_bound` comes before its `bound`; ends come first."""
        own = transform(
            "candidates", lambda x: event(x[bound], bound == "start", False)
        )
        seeds = transform(
            "seeds", lambda x: event(x[seed_bound], seed_bound == "start", True)
        )
        places = transform(
            sort_array(concat(own, seeds)), lambda x, i: when(~x["seed"], i)
        )
        return array_compact(places)

    # A candidate overlaps a seed if more seeds start before its end than end before its start.
    touched = zip_with(
        seeds_passed("end", "start"), seeds_passed("start", "end"), lambda a, b: a > b
    )
    candidates = mentions.withColumn("is_seed", touched).selectExpr(
        *DOC_KEY, "inline(arrays_zip(candidates, is_seed))"
    )

    def words(side: str) -> Column:
        plain = regexp_replace(lower(col("candidates")[side]), r"[0-9]+", "0")
        return regexp_extract_all(plain, lit(r"[\p{L}\p{N}]+"), 0)

    # A pattern that needs a word which is not there is null.
    patterns = """array_compact(array(
        get(before, 0) || ' _',
        get(before, 1) || ' ' || get(before, 0) || ' _',
        get(before, 0) || ' _ ' || get(after, 0),
        '_ ' || get(after, 0) || ' ' || get(after, 1)))"""
    contexts = candidates.withColumns(
        {"before": reverse(words("before")), "after": words("after")}
    )
    return materialize(
        contexts.selectExpr(
            *DOC_KEY,
            "candidates.start",
            "candidates.end",
            "xxhash64(candidates.value) AS instance",
            "is_seed",
            f"explode({patterns}) AS pattern",
        )
    )


def _bootstrap_patterns(occurrences: DataFrame, min_confidence: float) -> DataFrame:
    """Score the graph of patterns and instances in turn, until no further pattern is trusted.

    A seed scores 1. A pattern's confidence is the mean score of its distinct instances, and an
    instance found by trusted patterns scores a little less than the best of them.

    An unknown instance may be personal data too, so in that mean it weighs only what chance would
    have brought with it: the known instances outside the pattern per unknown one in the corpus, and
    1 at most. One over the pattern's support is added, so a few seeds cannot vouch for a flood.
    """
    if not 0 < min_confidence <= 1:
        raise ValueError("min_confidence must be above 0 and at most 1")
    edges = materialize(
        occurrences.groupBy("pattern", "instance").agg(
            bool_or("is_seed").alias("is_seed")
        )
    )
    hot_instances, hot_patterns = (
        HotKeys.find(edges, [end]) for end in ("instance", "pattern")
    )
    evidence = seeds = edges.filter("is_seed").selectExpr("instance", "1D AS score")
    trusted = edges.selectExpr("pattern", "0D AS confidence", "0 AS round").limit(0)
    n_instances = edges.select("instance").distinct().count()
    # Sums of decimals are exact, so no order of addition can tip a pattern over the threshold.
    tallies = (
        "double(sum(cast(score AS decimal(10, 9)))) AS total",
        "count(score) AS support",
        "count_if(score IS NULL) AS unseen",
    )
    number = 0
    while True:
        number += 1
        scores = materialize(
            evidence.groupBy("instance").agg(F.max("score").alias("score"))
        )
        n_known = scores.count()
        by_chance = (n_known - col("support")) / max(n_instances - n_known, 1)
        weight = least(by_chance + expr("try_divide(1, support)"), lit(1.0))
        confidence = col("total") / (
            col("support") + weight * col("unseen") + _CONFIDENCE_SMOOTHING
        )
        new = materialize(
            hot_instances.join(edges, scores, "left")
            .groupBy("pattern")
            .agg(*map(expr, tallies))
            .select(
                "pattern", confidence.alias("confidence"), lit(number).alias("round")
            )
            .filter(col("confidence") >= min_confidence)
            .join(trusted.select("pattern"), "pattern", "left_anti")
        )
        if new.isEmpty():
            return trusted
        trusted = trusted.unionByName(new)
        found = hot_patterns.join(edges, trusted)
        evidence = seeds.union(found.select("instance", col("confidence") * _DECAY))


def _extract_regex_matches(text: Column, pattern: str) -> Column:
    """`(value, start, end, before, after)` for each match, the last two being its nearest text."""

    def described(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        steps = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            _prefix_scan(steps, lambda a, b: a + b),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).cast("long").alias("start"),
                end.cast("long").alias("end"),
                substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    return _evaluate_once(
        struct(values.alias("values"), split(text, pattern).alias("gaps")), described
    )


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often it is used."""
    return transform(F.array(value), lambda x: use(x))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sums, or the like, of an array, in a logarithmic number of passes."""

    def widen(so_far: Column, power: Column) -> Column:
        reach = F.pow(lit(2), power).cast("int")
        return transform(
            so_far,
            lambda x, i: when(i >= reach, combine(x, so_far[i - reach])).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, widen
        )

    return _evaluate_once(values, scan)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)
    if kind == "card":
        return when(
            length(_extract_digits(value)).between(14, 19),
            _passes_luhn(_extract_digits(value)),
        )
    if kind == "phone":
        return length(_extract_digits(value)).between(10, 15)
    return lit(True)


def _passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (place % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    from_the_right = regexp_extract_all(reverse(digits), lit("."), 0)
    total = aggregate(transform(from_the_right, weighted), lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _masked(text: Column, spans: Column) -> Column:
    """The text with marks in place of its spans. An array of characters is cut in constant time."""

    def rebuilt(parts: Column) -> Column:
        characters = parts["characters"]
        covered = parts["covered"]

        def between(start: Column, end: Column) -> Column:
            stretch = F.slice(
                characters, (start + 1).cast("int"), (end - start).cast("int")
            )
            return array_join(stretch, "")

        def up_to_mark(span: Column, i: Column) -> Column:
            before = coalesce(get(covered, i - 1), lit(0))
            mark = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= before, concat(between(before, span["start"]), mark)
            )

        tail = between(element_at(covered, -1), size(characters))
        return concat(array_join(transform(spans, up_to_mark), ""), tail)

    characters = regexp_extract_all(text, lit("(?s)."), 0).alias("characters")
    return _evaluate_once(
        struct(characters, _prefix_scan(spans["end"], greatest).alias("covered")),
        rebuilt,
    )
