"""Licence scanning by sentence rules, in built-in functions only and without a shuffle.

A text is cut into sentences, each sentence is normalised and mapped to the identifiers of the known
licence sentences in it, and the sequence of identifiers is matched against ordered rules (German,
Manabe and Inoue, "A sentence-matching method for automatic license identification", ASE 2010).
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import let, text_or_empty, with_struct_fields
from daybook.llm.license_catalog import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
    UNNAMED_GRANT,
)

UNKNOWN_SENTENCE = "_"

# A full stop before white space, but not that of "v. 2.0"; or a line that holds comment marks at most.
_SENTENCE_END = r"\.(?<!\bv\.)\s|\n[ \t\r*#/;-]*+\n"
_NON_WORD = r"[^\p{L}\p{N}.]++|(?<![0-9])\.|\.(?![0-9])"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add what the whole `text` says about its licence, replacing columns of the same names.

    `license_sentences` lists the known sentences in the order in which they first appear, and
    `licenses` those whose rules match, in rule order. `license_category` is the most restrictive
    category among them. A text that is null, empty or silent on the matter has two empty lists and a
    null category; merely naming a licence grants nothing. Repeated rows stay repeated; no rows give none.
    """
    findings = let(
        F.lower(text_or_empty()),
        lambda text: F.when(
            _has_license_keyword(text), let(_extract_sentence_ids(text), _apply_rules)
        ),
    )
    nothing = F.array().cast("array<string>")
    no_findings = F.struct(
        nothing.alias("license_sentences"),
        nothing.alias("licenses"),
        F.lit(None).cast("string").alias("license_category"),
    )
    return with_struct_fields(documents, F.coalesce(findings, no_findings))


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(cue) for cue in LICENSE_KEYWORDS))


def _extract_sentence_ids(text: Column) -> Column:
    """The identifiers of a lower-cased text's sentences, in order."""

    def identify(sentence: Column) -> Column:
        known = F.when(
            _has_license_keyword(sentence),
            let(_normalise_sentence(sentence), _match_known_sentences),
        )
        return let(
            known,
            lambda found: F.when(F.size(found) > 0, found).otherwise(
                F.array(F.lit(UNKNOWN_SENTENCE))
            ),
        )

    return F.flatten(F.transform(F.split(text, _SENTENCE_END), identify))


def _normalise_sentence(sentence: Column) -> Column:
    words = F.trim(
        F.regexp_replace(F.regexp_replace(sentence, _NON_WORD, " "), " {2,}", " ")
    )
    return F.replace(words, F.lit("licenc"), F.lit("licens"))


def _match_known_sentences(sentence: Column) -> Column:
    """Notices often lack full stops, so one sentence may hold several. They go by place, then by catalog order."""
    places = F.array(
        *(
            F.struct(
                F.regexp_instr(sentence, F.lit(pattern)).alias("place"),
                F.lit(number),
                F.lit(name).alias("name"),
            )
            for number, (name, pattern) in enumerate(SENTENCE_PATTERNS.items())
        )
    )

    def names(matches: Column) -> Column:
        def is_specific(match: Column, index: Column) -> Column:
            return (match["name"] != UNNAMED_GRANT) | ~match["place"].eqNullSafe(
                F.get(matches, index - 1)["place"]
            )

        return F.filter(matches, is_specific)["name"]

    return let(F.sort_array(F.filter(places, lambda match: match["place"] > 0)), names)


def _apply_rules(identifiers: Column) -> Column:
    """Apply the rules in order to the identifiers, written as `<a><b>`, each rule blanking what it matched."""
    state = F.struct(
        F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">")).alias(
            "sequence"
        ),
        F.array()
        .cast("array<struct<license: string, category: string, pattern: string>>")
        .alias("matched"),
    )
    rules = F.array(
        *(
            F.struct(
                F.lit(name).alias("license"),
                F.lit(category).alias("category"),
                F.lit(_build_rule_pattern(steps)).alias("pattern"),
            )
            for name, category, steps in RULES
        )
    )

    def apply(state: Column, rule: Column) -> Column:
        rest = F.regexp_replace(
            state["sequence"], rule["pattern"], F.lit(f"<{UNKNOWN_SENTENCE}>")
        )
        advanced = F.struct(
            rest.alias("sequence"),
            F.array_append(state["matched"], rule).alias("matched"),
        )
        return F.when(
            F.regexp_like(state["sequence"], rule["pattern"]), advanced
        ).otherwise(state)

    def report(state: Column) -> Column:
        categories = F.array_intersect(
            F.lit([*CATEGORIES, RIGHTS_RESERVED]), state["matched"]["category"]
        )
        return F.struct(
            F.array_remove(F.array_distinct(identifiers), UNKNOWN_SENTENCE).alias(
                "license_sentences"
            ),
            F.array_distinct(state["matched"]["license"]).alias("licenses"),
            F.get(categories, 0).alias("license_category"),
        )

    return F.aggregate(rules, state, apply, report)


def _build_rule_pattern(sentences: str) -> str:
    """A rule's sentences as a regular expression over `<a><b>`."""

    def step(name: str) -> str:
        return (
            r"(?:<\w+>){0,3}?"
            if name == "..."
            else f"(?:<(?:{name.rstrip('?')})>)" + "?" * name.endswith("?")
        )

    return "".join(map(step, sentences.split()))
