"""Training data for the personal-data tagger: sampled labelled rows, or synthetic values inserted into corpus text.

All synthetic addresses, numbers and keys are randomly generated, not taken from real people.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.char_tagger import LabelledText, Span
from daybook.llm.columns import excerpt, is_sampled, text_or_empty

_EXCERPT_CHARS = 120
_SHARE_RUN_TOGETHER = 0.3
_SHARE_WITH_SYMBOLS = 0.08
_SHARE_IN_CAPITALS = 0.15
# Corpus words containing a digit or @ may be real PII, which the tagger would learn as negative examples.
_POSSIBLE_PII_PATTERN = re.compile(r"(?<!\S)\S*[0-9@]\S*")

# Template placeholders: 9 is a digit, h a hexadecimal digit, k a letter or digit, U an uppercase letter or
# digit, w a word and o an octet (0-255). A backslash escapes the next character.
_PII_TEMPLATES = {
    "email": (
        "w@w.com",
        "w.w@w.org",
        "w.99@w9.w.net",
        "w_w9@w-w.de",
        "w9999@w.co.u\\k",
        "w(at)w.com",
        "w.w[at]w.fr",
    ),
    "ip": (
        "o.o.o.o",
        "o.o.o.o",
        "o.o.o.o",
        ":".join(["hhhh"] * 8),
        "2001:hhh:hhhh::hhhh:hh",
    ),
    "card": (
        "9" * 16,
        "9" * 16,
        "9" * 15,
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 999 9999999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "09 99 99 99 99",
    ),
    "secret": (
        "h" * 32,
        "h" * 40,
        "h" * 40,
        "k" * 32,
        "AKIA" + "U" * 16,
        "s\\k_" + "k" * 24,
    ),
}
_NON_PII_TEMPLATES = (
    "9",
    "99",
    "999",
    "9999",
    "1999",
    "2029",
    "99999",
    "999999",
    "9.9",
    "9.9.",
    "9.",
    "9.99.9",
    "v9.9",
    "99%",
    "$9,999.99",
    "9,999,999",
    "2029-09-19",
    "19.09.1999",
    "9/19/2029",
    "19:39",
    "1999-2019",
    "(1999)",
    "[99]",
    "9t\\h",
    "w9",
    "@w",
    "w.com",
    "\\http://w.org/w",
    '"w"',
    "w-w",
    "w_w()",
    "w = 9",
    "w: w",
    "w's",
    "(w)",
    "9 + 99",
    "UU-UU 9.9",
    "w; w/w",
)
_SECRET_AFFIXES = (
    ('token = "', '"'),
    ("api_key: ", ""),
    ("SECRET=", ""),
    ("key='", "'"),
    ("Bearer ", ""),
    ("", ""),
)
_SUFFIXES = ("", "", "", "", ".", ",", "!!", "###")
_ALPHABETS = {
    "9": string.digits,
    "h": string.hexdigits[:16],
    "k": string.ascii_letters + string.digits,
    "U": string.ascii_uppercase + string.digits,
}


def sample_labelled(
    labelled: DataFrame, max_examples: int = 20_000
) -> list[LabelledText]:
    """Sample up to `max_examples` rows of `labelled` (text, spans of kind, start, end). Texts should be short."""
    rows = labelled.filter("text IS NOT NULL AND spans IS NOT NULL").select(
        "text", "spans"
    )
    sample = (
        rows.filter(is_sampled(max_examples / max(rows.count(), 1)))
        .orderBy(F.xxhash64("text"))
        .limit(max_examples)
    )
    return [
        LabelledText(
            text, [Span(span["kind"], span["start"], span["end"]) for span in spans]
        )
        for text, spans in sample.collect()
    ]


def generate_synthetic_examples(
    documents: DataFrame, examples: int = 8000, seed: int = 0
) -> list[LabelledText]:
    """Insert synthetic PII and hard negatives into a sample of at most `examples` excerpts from `documents`.

    The excerpts teach the tagger what ordinary text in this corpus looks like. Some examples use
    random words instead, so that even a tiny or empty corpus produces a usable model.
    """
    texts = documents.select(text_or_empty().alias("text"))
    sample = texts.filter(is_sampled(examples / max(texts.count(), 1))).select(
        excerpt(_EXCERPT_CHARS).alias("text")
    )
    excerpts = [
        row.text
        for row in sample.distinct()
        .orderBy(F.xxhash64("text"))
        .limit(examples)
        .collect()
    ]
    rng = Random(seed)
    base_texts = [_POSSIBLE_PII_PATTERN.sub("", text) for text in excerpts]
    base_texts += [_random_sentence(rng) for _ in range(examples // 10)]
    return [
        _generate_example(base_texts[i % len(base_texts)], rng) for i in range(examples)
    ]


def _generate_example(base_text: str, rng: Random) -> LabelledText:
    """Generate an example with up to three consecutive PII values, as in a signature or form."""
    words = _add_hard_negatives(base_text, rng)
    if rng.random() < 0.2:
        return LabelledText(" ".join(words), [])

    insert_index = rng.randint(0, len(words))
    text = " ".join(words[:insert_index])[-45:] + rng.choice("    \n")
    spans = []
    for kind in rng.choices(list(_PII_TEMPLATES), k=rng.randint(1, 3)):
        value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
        prefix, suffix = rng.choice(_SECRET_AFFIXES) if kind == "secret" else ("", "")
        start = len(text) + len(prefix)
        spans.append(Span(kind, start, start + len(value)))
        text += prefix + value + suffix + rng.choice(_SUFFIXES) + rng.choice("    \n")
    text += " ".join(words[insert_index:])[:45]
    return LabelledText(
        text.upper() if rng.random() < 0.05 and text.isascii() else text, spans
    )


def _add_hard_negatives(base_text: str, rng: Random) -> list[str]:
    """Split the text into words and randomly add hard negatives.

    The tagger must not learn to flag a word just for its length, capitalisation or repeated symbols.
    """
    words = base_text.split(" ")
    for _ in range(rng.choice((0, 0, 1, 2))):
        words.insert(
            rng.randint(0, len(words)),
            _fill_template(rng.choice(_NON_PII_TEMPLATES), rng),
        )
    if rng.random() < _SHARE_RUN_TOGETHER:
        words[rng.randrange(len(words))] += _fill_template(
            rng.choice((".w", "w", "ww")), rng
        )
    if rng.random() < _SHARE_WITH_SYMBOLS:
        words = [
            word + rng.choice(string.punctuation) * rng.choice((0, 2, 3))
            for word in words
        ]
    return (
        [word.upper() for word in words] if rng.random() < _SHARE_IN_CAPITALS else words
    )


def _fill_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] in _ALPHABETS:
            return rng.choice(_ALPHABETS[match[0]])
        if match[0] == "o":
            return str(rng.randrange(256))
        return _random_word(rng) if match[0] == "w" else match[0][-1]

    return re.sub(r"\\.|[9hkUw]|\bo\b", expand_placeholder, template)


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase + "aeiou", k=rng.randint(2, 10)))


def _random_sentence(rng: Random) -> str:
    words = (
        _random_word(rng) + rng.choice(("", "", "", "", "", ",", ".", ":"))
        for _ in range(16)
    )
    return " ".join(word.capitalize() if rng.random() < 0.2 else word for word in words)
