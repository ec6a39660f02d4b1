"""Licence notices in documents, found by the Dice coefficient of word bigrams."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.licence_texts import NOTICES

TEMPLATES = "array<struct<licence: string, n_words: int, pairs: array<string>, telling: array<string>>>"


def _templates(notices: list[tuple[str, str]], min_dice: float) -> list[dict]:
    """Each wording's word count, its distinct word pairs, and those of which every likeness shares one.

    A likeness shares at least ``min_dice / (2 - min_dice)`` of the pairs, so
    it can't miss all of any larger rest. That rest is made of pairs that few
    other wordings hold, long ones first.
    """
    found = []
    for licence, wording in notices:
        words = re.findall(r"[^\W_]+", wording.lower())
        found.append({"licence": licence, "n_words": len(words),
                      "pairs": list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))})
    held = Counter(pair for template in found for pair in template["pairs"])
    for template in found:
        pairs = template["pairs"]
        fewest = math.ceil(len(pairs) * min_dice / (2 - min_dice) - 1e-9)
        template["telling"] = sorted(pairs, key=lambda pair: (held[pair], -len(pair)))[:len(pairs) - fewest + 1]
    return found


def _once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that later filters and uses don't compute again: they can't pass the explode."""
    return rows.select("*", F.explode(F.array(value)).alias(name))


def _likenesses(template: Column, min_dice: float) -> Column:
    """The windows of a document's ``pairs`` as long as the template that reach ``min_dice``, from left to right."""
    def window(start: Column) -> Column:
        pairs = F.array_distinct(F.slice("pairs", start, template["n_words"] - 1))
        shared = F.size(F.array_intersect(pairs, template["pairs"]))
        return F.struct(start.alias("start"), shared.alias("shared"),
                        (2 * shared / (F.size(pairs) + F.size(template["pairs"]))).alias("dice"),
                        template["n_words"].alias("n_words"), template["licence"].alias("licence"))

    starts = F.filter(F.sequence(F.lit(1), F.size("pairs")),
                      lambda at: F.array_contains(template["pairs"], F.get("pairs", at - 1)))
    return F.filter(F.transform(starts, window), lambda found: found["dice"] >= min_dice)


def _best_of_overlapping(found: Column, kind: str) -> Column:
    """Go through windows from left to right; of one and the next that overlaps it, the better stays."""
    def rank(window: Column) -> Column:
        return F.struct(window["shared"], window["dice"], -window["start"])

    def step(state: Column, window: Column) -> Column:
        last = state["last"]
        apart = last.isNull() | (window["start"] >= last["start"] + last["n_words"])
        return F.struct(
            F.when(apart & last.isNotNull(), F.concat(state["kept"], F.array(last))).otherwise(state["kept"]).alias("kept"),
            F.when(apart | (rank(window) > rank(last)), window).otherwise(last).alias("last"))

    nothing = F.struct(F.array().cast(f"array<{kind}>").alias("kept"), F.lit(None).cast(kind).alias("last"))
    return F.aggregate(F.array_sort(found), nothing, step,
                       lambda state: F.concat(state["kept"], F.array(state["last"])))


def find_licences(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES,
                  min_dice: float = 0.8) -> DataFrame:
    """Find the passages of documents that read like a licence, its notice or its identifier.

    Texts are normalised to lower-case words of letters and digits, so a
    notice may run over several lines or share one with other text. Every
    window of a template's length that starts with one of its word pairs is
    compared with it by the Dice coefficient of their sets of word pairs. A
    template is compared only with texts that hold one of its telling pairs,
    without which no window is alike enough. All of it happens where the text
    is read: only what was found is shuffled.

    Returns one row per passage: ``doc_id``, ``first_word`` (from 0),
    ``licence``, ``dice`` and the passage's words as ``notice``. Of
    overlapping passages the one with the most word pairs of its template
    stays. Null and empty texts and tables give no rows; repeated rows are
    reported once.
    """
    templates = _templates(notices, min_dice)
    telling = F.from_json(F.lit(json.dumps(sorted({pair for t in templates for pair in t["telling"]}))), "array<string>")
    known = F.from_json(F.lit(json.dumps(templates)), TEMPLATES)
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    others = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, others), F.slice("words", 2, others), lambda a, b: F.concat_ws(" ", a, b))
    texts = _once(documents.where("text IS NOT NULL").select("doc_id", "text"), "words", words).drop("text")
    told = _once(_once(texts, "pairs", pairs), "told", F.array_intersect("pairs", telling)).where(F.size("told") > 0)
    alike = F.flatten(F.transform(F.filter(known, lambda template: F.arrays_overlap(template["telling"], F.col("told"))),
                                  lambda template: _likenesses(template, min_dice)))
    found = _once(told, "found", alike).where(F.size("found") > 0)
    kind = found.schema["found"].dataType.elementType.simpleString()
    return (found.select("doc_id", "words", F.explode(_best_of_overlapping(F.col("found"), kind)).alias("best"))
            .select("doc_id", (F.col("best.start") - 1).alias("first_word"), "best.licence", "best.dice",
                    F.concat_ws(" ", F.slice("words", F.col("best.start"), F.col("best.n_words"))).alias("notice"))
            .distinct())
