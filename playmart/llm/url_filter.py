"""Blocking web pages by rules on their hosts and paths, and by mined combinations of URL tokens."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
VERDICT = "verdict="


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return pages.select("*", F.translate(F.regexp_extract(url, URL_PARTS, 1), UPPER, LOWER).alias("host"),
                        F.regexp_extract(url, URL_PARTS, 2).alias("path"))


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest of the rules that fit ``host`` and ``path``, or null.

    A rule such as ``example.com/en/`` fits its host and all subdomains where
    the path starts with the rule's.
    """
    fitting = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        host, slash, path = rule.partition("/")
        same = (F.col("host") == host) | F.col("host").endswith("." + host)
        fitting.append(F.when(same & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("string")


def url_tokens() -> Column:
    """The distinct labels of ``host`` and segments of ``path``, each with its kind."""
    labels = F.transform(F.split("host", r"\."), lambda label: F.concat(F.lit("host:"), label))
    segments = F.transform(F.split("path", "/"), lambda segment: F.concat(F.lit("path:"), segment))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda token: ~token.endswith(":")))


def frequent_tokens(baskets: DataFrame, min_support: float) -> dict[str, str]:
    """Every token in at least ``min_support`` of the baskets, with one to stand for all that share its pages.

    Tokens that always stand together would multiply the combinations to
    mine without adding any. Brings at most (tokens a page / ``min_support``)
    rows to the driver.
    """
    page = F.xxhash64("tokens")
    counted = (baskets.select(page.alias("page"), F.explode("tokens").alias("token")).groupBy("token")
               .agg(F.count("*").alias("n"), F.sum(F.col("page").cast("decimal(38,0)")).alias("pages")))
    wanted = counted.where(F.col("n") >= baskets.count() * min_support)
    same = wanted.groupBy("n", "pages").agg(F.min("token").alias("first"), F.collect_list("token").alias("tokens"))
    return {token: row["first"] for row in same.collect() for token in row.tokens}


def mine_rules(pages: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Token combinations that go with a verdict, from pages with ``tokens`` and ``verdict`` (null: not known).

    FP-growth finds the combinations in at least ``min_support`` of the pages;
    those with one verdict in at least ``min_confidence`` of all their pages,
    pages without a verdict included, become rules. Their tokens are frequent,
    so they are few however many pages there are. Returns ``antecedent``,
    ``verdict``, ``confidence`` and ``support``.
    """
    standing_for = frequent_tokens(pages, min_support)
    schema = "antecedent array<string>, verdict string, confidence double, support double"
    if not standing_for:
        return pages.sparkSession.createDataFrame([], schema)
    names = F.create_map(*(F.lit(part) for pair in standing_for.items() for part in pair))
    tokens = F.array_distinct(F.array_compact(F.transform("tokens", lambda token: names[token])))
    verdict = F.array_compact(F.array(F.concat(F.lit(VERDICT), "verdict")))
    baskets = pages.select(F.concat(tokens, verdict).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    return (model.associationRules.withColumn("consequent", F.element_at("consequent", 1))
            .where(F.col("consequent").startswith(VERDICT))
            .select("antecedent", F.substring("consequent", len(VERDICT) + 1, 100).alias("verdict"),
                    "confidence", "support"))


def match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the most confident rule whose tokens a page has, per ``host`` and ``path``.

    Rules are found by an inverted index that lists each under one of its
    tokens, its longest, which tends to be its rarest.
    """
    index = rules.select("*", F.element_at(F.array_sort(F.transform("antecedent", lambda t: F.struct(
        (-F.length(t)).alias("order"), t.alias("token")))), 1)["token"].alias("token"))
    has_all = F.size(F.array_except("antecedent", "tokens")) == 0
    strength = F.struct("confidence", "support", "verdict")
    return (baskets.select("host", "path", "tokens", F.explode("tokens").alias("token"))
            .join(index, "token").where(has_all)
            .groupBy("host", "path").agg(F.max(strength)["verdict"].alias("mined")))


def judge_urls(pages: DataFrame, rules: dict[str, str], min_support: float = 0.01,
               min_confidence: float = 0.8) -> DataFrame:
    """Judge every page's URL by the longest fitting rule, or else by mined token combinations.

    ``rules`` maps rules such as ``example.com/en/`` to ``allow`` or
    ``block``. Pages with a rule are labelled by it. Token combinations are
    mined from all pages, so those that mostly stand on pages without a rule
    don't judge; the others judge the pages without a rule, and a page that
    none fits is allowed. Returns ``page_id``, ``host``, ``path``, ``rule``
    (or null) and ``verdict``; null URLs and those without ``://`` have an
    empty host and path. Repeated rows are judged alike.
    """
    parts = with_url_parts(pages.select("page_id", "url")).select("page_id", "host", "path")
    ruled = parts.withColumn("rule", longest_rule(rules))
    blocked = F.col("rule").isin([rule for rule, verdict in rules.items() if verdict == "block"])
    given = F.when(F.col("rule").isNotNull(), F.when(blocked, "block").otherwise("allow"))
    known = ruled.select(url_tokens().alias("tokens"), given.alias("verdict"))
    open_urls = (ruled.where("rule is null").select("host", "path").distinct()
                 .withColumn("tokens", url_tokens()))
    mined = match_rules(open_urls, mine_rules(known, min_support, min_confidence))
    return (ruled.join(mined, ["host", "path"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce(given, "mined", F.lit("allow")).alias("verdict")))
