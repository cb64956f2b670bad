"""URL filtering with explicit site rules, falling back to token rules mined from labelled data."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
)

from rookery.llm.frames import temp_column_name, with_struct_fields
from rookery.plans.checkpoints import materialize
from rookery.plans.settings import choose_num_partitions
from rookery.plans.skew import HotKeys, skew_join

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class SiteRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains with the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


class TokenRule(NamedTuple):
    """An association rule that matches URLs containing all of `tokens`.

    `support` is the number of matching URLs labelled bad; `confidence` is their share of matches.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float


def url_part(url: Column, group: int) -> Column:
    """Extract the host (1), path (2) or query (3) after the first `://`; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def url_tokens(url: Column) -> Column:
    """Return the distinct lowercase tokens of the host, path and query, such as `host:casino`.

    Each run of digits is normalized to 0, so that rules cannot overfit to page numbers.
    """

    def tokenize_part(group: int, prefix: str) -> Column:
        text = regexp_replace(lower(url_part(url, group)), "[0-9]+", "0")
        words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def filter_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    token_rules: Sequence[TokenRule] = (),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `token_rule` and `verdict` (allow or block) for each `url`.

    The longest matching site rule applies, with block taking precedence on ties, and `rule` holds
    its host and path. If no site rule matches, a page is blocked when a token rule matches.
    `token_rule` always holds the first matching token rule, even when a site rule applies.

    A null URL, or one without `://`, has an empty host and path and is allowed. Rows are evaluated
    independently without a shuffle, so duplicate rows, skewed hosts and empty input need no special
    handling.
    """
    url = col("url")
    host = translate(url_part(url, 1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    parsed = pages.withColumns({"host": host, "path": url_part(url, 2)})
    site_cases = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            site_rules, key=lambda x: (-len(x.host + x.path), x.verdict != "block")
        )
    ]
    site_match = coalesce(*site_cases, lit(None).cast("array<string>"))
    temp_col = temp_column_name()
    matched = parsed.withColumn(
        temp_col, get(_find_matching_rules(token_rules, url_tokens(url)), 0)
    )
    token_verdict = when(isnull(temp_col), "allow").otherwise("block")
    result = struct(
        site_match[0].alias("rule"),
        coalesce(site_match[1], token_verdict).alias("verdict"),
        col(temp_col).alias("token_rule"),
    )
    return with_struct_fields(matched, result).drop(temp_col)


def mine_token_rules(
    labelled: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_cases: int = 5,
    mined_tokens: int = 10,
) -> list[TokenRule]:
    """Mine token rules that predict bad URLs from `(url, is_bad)`, by descending confidence.

    FP-growth finds the itemsets that occur in at least `min_cases` bad URLs and at least a
    `min_support` fraction of them. These are then counted over all labelled URLs. An itemset of any
    length becomes a rule if it reaches `min_confidence` and none of its proper subsets does.

    FP-growth enumerates every frequent itemset, and a long repeated URL makes all its subsets
    frequent. It therefore receives only the `mined_tokens` most predictive tokens of each URL, and
    itemsets with other tokens are extended through joins. `mined_tokens` only splits the work
    between the two stages and does not affect the result.

    Rows with a null label are ignored, duplicate rows each count, and a null URL has no tokens.
    Returns no rules if there are too few bad URLs.
    """
    examples = labelled.filter("is_bad IS NOT NULL").select(
        url_tokens(col("url")).alias("tokens"),
        col("is_bad").cast("boolean"),
        monotonically_increasing_id().alias("example"),
    )
    examples = materialize(examples)
    min_count = max(
        min_cases, math.ceil(min_support * examples.filter("is_bad").count()), 1
    )
    baskets = materialize(_build_baskets(examples, min_count))
    rule_metrics = _run_fp_growth(baskets, min_count, mined_tokens)
    for level in _extend_itemsets(baskets, min_count, min_confidence, mined_tokens):
        rule_metrics = rule_metrics.unionByName(level)
    confident_rules = (
        rule_metrics.filter(col("confidence") >= min_confidence)
        .drop("cover")
        .distinct()
    )
    rules = [
        TokenRule(tuple(tokens), *metrics)
        for tokens, *metrics in confident_rules.collect()
    ]
    index = _RuleIndex(rules)
    minimal_rules = (rule for rule in rules if len(index.matches(rule.tokens)) == 1)
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def _build_baskets(examples: DataFrame, min_count: int) -> DataFrame:
    """Return `(items, n_bad, n_urls, basket)` per set of frequent tokens, most predictive first."""
    occurrences = examples.selectExpr("example", "is_bad", "explode(tokens) AS token")
    n_bad = count_if("is_bad").alias("n_bad")
    token_counts = occurrences.groupBy("token").agg(n_bad, count("*").alias("n_rows"))
    frequent_tokens = materialize(token_counts.filter(f"n_bad >= {min_count}"))
    ranked_sql = (
        "sort_array(collect_list(struct(-n_bad / n_rows AS order, token))).token"
    )
    return (
        HotKeys.from_sizes(frequent_tokens, ["token"])
        .join(occurrences, frequent_tokens)
        .groupBy("example", "is_bad")
        .agg(expr(f"{ranked_sql} AS items"))
        .groupBy("items")
        .agg(n_bad, count("*").alias("n_urls"))
        .withColumn("basket", monotonically_increasing_id())
    )


def _compute_rule_metrics(matches: DataFrame, *keys: str) -> DataFrame:
    """Compute each rule's `support` (bad matches), `cover` (all matches) and `confidence`."""
    totals = F.sum("n_bad").alias("support"), F.sum("n_urls").alias("cover")
    return (
        matches.groupBy(*keys)
        .agg(*totals)
        .withColumn("confidence", expr("support / cover"))
    )


def _run_fp_growth(baskets: DataFrame, min_count: int, mined_tokens: int) -> DataFrame:
    """Mine itemsets from the first `mined_tokens` items of bad URLs and count them over all URLs.

    The number of itemsets collected to the driver is bounded by the number of subsets of
    `mined_tokens` items divided by the minimum support.
    """
    # Cap replication at `min_count`, which already makes every subset of a basket frequent.
    prefixes = baskets.filter("n_bad > 0").select(
        F.slice("items", 1, mined_tokens).alias("items"),
        explode(sequence(lit(1), least("n_bad", lit(min_count)))),
    )
    prefixes = materialize(prefixes.select("items"))
    candidates = []
    if (n_prefixes := prefixes.count()) >= min_count:
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / n_prefixes,
            numPartitions=choose_num_partitions(
                baskets.sparkSession, n_prefixes * mined_tokens
            ),
        )
        itemsets = fp_growth.fit(prefixes).freqItemsets
        candidates = [
            TokenRule(tuple(sorted(items)), n, 0.0) for items, n in itemsets.collect()
        ]
    matches = baskets.withColumn(
        "rule", explode(_find_matching_rules(candidates, col("items")))
    )
    return _compute_rule_metrics(matches, "rule").withColumn("rule", split("rule", " "))


def _extend_itemsets(
    baskets: DataFrame, min_count: int, min_confidence: float, mined_tokens: int
) -> Iterator[DataFrame]:
    """Yield, level by level, itemsets whose least predictive token was ever cut from FP-growth.

    Each level extends the itemsets by a more predictive token. An itemset stops growing once it
    cannot lead to a minimal rule: it is infrequent, already confident, or matches the same good
    URLs as its parent. Any resulting rule would then be at least as confident without the last
    token.
    """
    truncated = baskets.filter(f"n_bad > 0 AND size(items) > {mined_tokens}")
    if truncated.isEmpty():
        return
    tail_tokens = truncated.selectExpr(
        f"explode(slice(items, {mined_tokens + 1}, size(items))) AS token"
    )
    occurrences = materialize(
        baskets.selectExpr("* EXCEPT (items)", "posexplode(items) (place, token)")
    )
    matches = skew_join(
        occurrences, tail_tokens.distinct(), "token", "left_semi"
    ).selectExpr(
        "basket",
        "n_bad",
        "n_urls",
        "place AS reached",
        "array(token) AS rule",
        "-1L AS good_before",
    )
    while True:
        matches = materialize(matches)
        metrics = _compute_rule_metrics(matches, "rule", "good_before").filter(
            f"support >= {min_count}"
        )
        metrics = materialize(
            metrics.filter("cover - support != good_before").drop("good_before")
        )
        yield metrics
        frontier = metrics.filter(col("confidence") < min_confidence)
        if frontier.isEmpty():
            return
        matches = (
            skew_join(
                matches, frontier.selectExpr("rule", "cover - support AS good"), "rule"
            )
            .join(occurrences.select("basket", "place", "token"), "basket")
            .filter("place < reached")
            .selectExpr(
                "basket",
                "n_bad",
                "n_urls",
                "place AS reached",
                "sort_array(array_append(rule, token)) AS rule",
                "good AS good_before",
            )
        )


class _RuleIndex:
    """An inverted index that keys each rule by its rarest token across all rules."""

    def __init__(self, rules: Sequence[TokenRule]):
        token_counts = Counter(token for rule in rules for token in rule.tokens)
        self._postings: dict[str, list[tuple[int, tuple[str, ...]]]] = {}
        for position, rule in enumerate(rules):
            rarest = min(rule.tokens, key=token_counts.__getitem__)
            self._postings.setdefault(rarest, []).append((position, rule.tokens))

    def matches(self, tokens: Sequence[str]) -> list[str]:
        """Return the rules fully contained in `tokens` as space-joined strings, in rule order."""
        token_set = set(tokens)
        candidates = (
            entry for token in token_set for entry in self._postings.get(token, ())
        )
        return [
            " ".join(rule)
            for _, rule in sorted(x for x in candidates if token_set.issuperset(x[1]))
        ]


def _find_matching_rules(rules: Sequence[TokenRule], tokens: Column) -> Column:
    index = _RuleIndex(rules)

    @arrow_udf("array<string>")
    def match(token_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(index.matches, token_lists.to_pylist()), pa.list_(pa.string())
        )

    return match(tokens)
