"""Licence statements in texts, by ordered signatures.

Everything is built from column expressions, so the scan stays in the JVM and
needs no shuffle.  A text is reduced to lower-case words; signatures whose
keyword it lacks are skipped, the others return the word positions of their
matches.  One pass over the sorted matches then drops those that lie within
another one and, where two overlap in part, keeps the one of higher priority.

A null text is the empty text and has no detections.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopflow.llm.license_rules import (
    COMMON_GROUND,
    IDENTIFIED,
    NAMED,
    Signature,
    identifier_chain,
    phrase_pattern,
    signatures,
)

NOTHING_FOUND = "array<struct<start:bigint,before_end:bigint,priority:int,label:string,strength:double>>"
SUMMARY = ("n_base", "first_word", "last_word", "base_labels", "labels", "score")
SPDX = " spdx "
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often, or in whatever loop, it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def spaced_words(text: Column) -> Column:
    """The lower-case words of a text, each with a blank of its own on either side; '' without words.

    Lower-casing other letters than A-Z as well neither joins nor splits words
    and produces no word of a signature.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_IN_WORDS, " "))
    return _once(
        words,
        lambda text: F.when(text == "", "").otherwise(
            F.concat(F.lit(" "), F.replace(text, F.lit(" "), F.lit("  ")), F.lit(" "))
        ),
    )


def count_words(spaced: Column) -> Column:
    blanks = F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.floor(blanks / 2)


def _rule_table(rules: list[Signature]) -> Column:
    """The signatures as one constant array; named places come first and have rank -1."""
    named = [(label, phrase, keyword, -1, 0.6) for label, phrase, keyword in NAMED]
    rows = named + [(r.label, r.phrase, r.keyword, r.priority, r.strength) for r in rules]
    return F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                F.lit(phrase_pattern(phrase)).alias("pattern"),
                F.lit(f" {keyword} ").alias("keyword"),
                F.lit(priority).alias("priority"),
                F.lit(strength).alias("strength"),
            )
            for label, phrase, keyword, priority, strength in rows
        ]
    )


def _places(spaced: Column, rule: Column) -> Column:
    """Where a signature matches: one struct for each place, counted in words."""
    matches = F.regexp_extract_all(spaced, rule["pattern"], F.lit(0))
    gaps = F.slice(F.split(spaced, rule["pattern"], -1), 1, F.size(matches))
    steps = F.zip_with(gaps, matches, lambda gap, match: F.struct(count_words(gap).alias("gap"), count_words(match).alias("n")))
    nothing = F.expr(f"named_struct('at', 0L, 'found', cast(array() as {NOTHING_FOUND}))")

    def step(so_far: Column, match: Column) -> Column:
        start = so_far["at"] + match["gap"]
        end = start + match["n"]
        place = F.struct(
            start.alias("start"),
            (-end).alias("before_end"),  # so that sorting puts the longer of two places first
            rule["priority"].alias("priority"),
            rule["label"].alias("label"),
            rule["strength"].alias("strength"),
        )
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(place)).alias("found"))

    return F.aggregate(steps, nothing, step, lambda done: done["found"])


def _resolved(places: Column) -> Column:
    """The labels and the greatest strength of the places that remain, from places sorted by start."""
    start = F.expr(
        "named_struct('end', 0L, 'priority', 99, 'label', cast(null as string), 'strength', 0D, "
        "'labels', cast(array() as array<string>), 'best', 0D)"
    )

    def settled(so_far: Column) -> tuple[Column, Column]:
        labels = F.array_union(so_far["labels"], F.array_compact(F.array(so_far["label"])))
        return labels, F.greatest(so_far["best"], so_far["strength"])

    def step(so_far: Column, place: Column) -> Column:
        labels, best = settled(so_far)
        end = -place["before_end"]
        apart = place["start"] >= so_far["end"]
        wins = (end > so_far["end"]) & (place["priority"] < so_far["priority"])
        taken = [
            end.alias("end"),
            place["priority"].alias("priority"),
            place["label"].alias("label"),
            place["strength"].alias("strength"),
        ]
        return (
            F.when(apart, F.struct(*taken, labels.alias("labels"), best.alias("best")))
            .when(wins, F.struct(*taken, so_far["labels"].alias("labels"), so_far["best"].alias("best")))
            .otherwise(so_far)
        )

    def finish(so_far: Column) -> Column:
        labels, best = settled(so_far)
        return F.struct(labels.alias("labels"), best.alias("strength"))

    return F.aggregate(places, start, step, finish)


def license_places(spaced: Column, rules: list[Signature] | None = None) -> Column:
    """All matches of all signatures in a text of ``spaced_words``, sorted by place; overlaps are not resolved yet."""
    rules = signatures() if rules is None else rules
    table = _rule_table(rules)
    keywords = sorted({rule.keyword for rule in rules} | {keyword for _, _, keyword in NAMED})

    def search(text: Column) -> Column:
        present = F.filter(F.array(*[F.lit(f" {k} ") for k in keywords]), lambda keyword: F.contains(text, keyword))
        identified = F.when(
            F.contains(text, F.lit(SPDX)), F.regexp_replace(text, identifier_chain(), f"$1 {IDENTIFIED}$2")
        )
        return _once(
            F.struct(present.alias("keywords"), identified.alias("identified")),
            lambda known: F.flatten(
                F.transform(
                    F.filter(table, lambda rule: F.array_contains(known["keywords"], rule["keyword"])),
                    lambda rule: _places(F.when(rule["keyword"] == SPDX, known["identified"]).otherwise(text), rule),
                )
            ),
        )

    nothing = F.expr(f"cast(array() as {NOTHING_FOUND})")
    return F.sort_array(_once(spaced, lambda text: F.when(text.rlike(f" (?:{COMMON_GROUND}) "), search(text)).otherwise(nothing)))


def license_summary(places: Column) -> Column:
    """A struct of what ``license_places`` found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of the four plain names, ``labels`` adds the labels of all places
    that overlapping ones do not suppress, ``score`` is the surest of those.
    """

    def summarise(found: Column) -> Column:
        named = F.filter(found, lambda place: place["priority"] < 0)
        base_labels = F.array_distinct(F.transform(named, lambda place: place["label"]))
        starts = F.transform(named, lambda place: place["start"])
        return _once(
            _resolved(F.filter(found, lambda place: place["priority"] >= 0)),
            lambda resolved: F.struct(
                F.size(named).cast("long").alias("n_base"),
                F.array_min(starts).alias("first_word"),
                F.array_max(starts).alias("last_word"),
                F.array_join(F.sort_array(base_labels), ",").alias("base_labels"),
                F.array_join(F.sort_array(F.array_union(base_labels, resolved["labels"])), ",").alias("labels"),
                resolved["strength"].alias("score"),
            ),
        )

    return _once(places, summarise)


def scan_licenses(text: Column) -> Column:
    """A struct of ``n_words`` and the summary of the licence statements of a text."""

    def scan(spaced: Column) -> Column:
        return _once(
            license_summary(license_places(spaced)),
            lambda found: F.struct(
                count_words(spaced).alias("n_words"),
                *[found[name].alias(name) for name in SUMMARY],
            ),
        )

    return _once(spaced_words(text), scan)
