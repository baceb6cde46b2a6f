"""Language identification with a linear softmax classifier over averaged hashed-subword embeddings.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017). It is trained
by stochastic gradient descent on a bounded sample collected from Spark. Prediction runs on full texts
in a single stage, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from daybook.llm.batches import HASHING_SLICE_BYTES, Words, each_slice, splitmix64
from daybook.llm.columns import excerpt, is_sampled, text_or_empty, with_struct_fields
from daybook.session import limit_batch_bytes

UNDETERMINED = "und"
NUM_BUCKETS = 1 << 18
EMBEDDING_DIM = 16
MAX_SUBWORD_LENGTH = 4

_LETTER = regex.compile(r"\p{L}")
_STEPS, _BATCH, _LEARNING_RATE = 1200, 8, 1.5
# Train and calibrate on snippets of 1 to 64 words so that scores are also reliable for short texts.
_MAX_SNIPPET_LENGTH_LOG2 = 6
_CALIBRATION_SNIPPETS = 4000
_LABEL_NOISE = (1e-4, 0.003, 0.01, 0.03, 0.1, 0.3)
# A prediction must be more likely than all other languages combined, and is always accepted at 3:1 odds.
_MIN_SCORE_RANGE = 0.51, 0.75


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size is `NUM_BUCKETS` times the number of languages, regardless of corpus size."""

    languages: tuple[str, ...]
    # Precomputed product of the embeddings and output weights, as averaging and the output layer are both linear.
    subword_logits: np.ndarray
    # Averaging discards text length, so logits are scaled by gain * subword_count ** growth.
    gain: float = 1.0
    growth: float = 0.0
    most_evidence: int = 1
    min_score: float = 0.0

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add or replace the columns `lang_pred`, `score` (its calibrated probability) and `rejected`.

        Predictions use the full `text` and no other column. A text that is null or has no letters is labelled
        `und`, scores 0 and is rejected. Other texts get the most likely language, with ties broken by name, and
        are rejected if they score below `min_score`. A model fitted without labels predicts `und` for every text
        and rejects only those without letters. Duplicate rows are preserved, and empty input gives empty output.
        """

        @F.arrow_udf("lang_pred STRING, score DOUBLE, rejected BOOLEAN")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._identify_texts, each_slice(batches, HASHING_SLICE_BYTES))

        limit_batch_bytes(documents.sparkSession)
        return with_struct_fields(documents, predict_language(text_or_empty()))

    def mean_logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean subword logits and the subword count for each text."""
        words = Words.split(texts)
        buckets, word_indices = hash_subwords(words.distinct)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))

        def sum_per_text(subword_values: np.ndarray | None) -> np.ndarray:
            word_sums = np.bincount(word_indices, subword_values, len(words.distinct))
            return np.bincount(text_indices, word_sums[words.codes], len(texts))

        counts = sum_per_text(None)
        sums = np.stack(
            [sum_per_text(logits[buckets]) for logits in self.subword_logits], axis=1
        )
        return sums / np.maximum(counts, 1)[:, None], counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            logits
            * (self.gain * np.minimum(counts, self.most_evidence) ** self.growth)[
                :, None
            ]
        )

    def _identify_texts(self, texts: pa.Array) -> pa.Array:
        logits, counts = self.mean_logits(texts)
        languages = np.where(
            counts > 0, np.array(self.languages)[logits.argmax(axis=1)], UNDETERMINED
        )
        scores = np.where(
            languages != UNDETERMINED,
            self.probabilities(logits, counts).max(axis=1),
            0.0,
        )
        rejected = (counts == 0) | (scores < self.min_score)
        return pa.StructArray.from_arrays(
            [languages, scores, rejected], ["lang_pred", "score", "rejected"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    *,
    examples_per_language: int = 2000,
    excerpt_chars: int = 400,
    max_languages: int = 200,
    rejection_rate: float = 0.01,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the rows of `labelled_df` (text, lang) that have a label and at least one letter.

    The sample is limited to about `examples_per_language` distinct texts per language, each cut to an
    excerpt of `excerpt_chars` characters. Raises ValueError if there are more than `max_languages` labels.
    A fifth of the sample is held out to calibrate the scores and choose a threshold that rejects
    `rejection_rate` of short snippets, and therefore far fewer full documents. The result is independent
    of row order and partitioning.
    """
    examples = _sample_per_language(
        labelled_df, examples_per_language, excerpt_chars, max_languages
    )
    if not examples:
        return LanguageModel((UNDETERMINED,), np.zeros((1, NUM_BUCKETS), np.float32))
    languages = tuple(sorted({row.lang for row in examples}))
    excerpts = [
        [row.excerpt for row in examples if row.lang == language]
        for language in languages
    ]
    rng = np.random.default_rng(seed)
    training = _generate_snippets(
        [texts[len(texts) // 5 :] for texts in excerpts], _STEPS * _BATCH, rng
    )
    calibration = _generate_snippets(
        [texts[: len(texts) // 5] or texts for texts in excerpts],
        _CALIBRATION_SNIPPETS,
        rng,
    )
    model = LanguageModel(languages, _train_sgd(training, len(languages), rng))
    return _calibrate(model, calibration, rejection_rate)


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every subword.

    A subword is an n-gram of up to `MAX_SUBWORD_LENGTH` lower-cased letters or word boundaries.
    """
    joined = " ".join(
        ["", *texts.to_numpy(zero_copy_only=False), " " * MAX_SUBWORD_LENGTH]
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lowercase_lookup = np.zeros(code_points.max() + 1, np.uint64)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        lowercase_lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if _LETTER.match(chr(code_point)) else 0
        )
    letters = lowercase_lookup[code_points]

    # A subword may start at the space before a text, so that space is assigned to the text.
    text_indices = np.repeat(
        np.arange(len(texts)), pc.utf8_length(texts).to_numpy() + 1
    )
    hashes, is_letter = letters[: len(text_indices)], letters > 0
    ngrams = [(splitmix64(hashes), is_letter[: len(text_indices)])]
    for size in range(2, MAX_SUBWORD_LENGTH + 1):
        hashes = splitmix64(
            ngrams[-1][0] + letters[size - 1 :][: len(text_indices)] + (size << 32)
        )
        if size == 2:
            ngrams.append((hashes, ngrams[-1][1] | is_letter[1:][: len(text_indices)]))
        else:
            ngrams.append(
                (hashes, ngrams[-1][1] & is_letter[size - 2 :][: len(text_indices)])
            )
    buckets = np.concatenate(
        [hashes[is_subword] for hashes, is_subword in ngrams]
    ).view(np.int64) & (NUM_BUCKETS - 1)
    return buckets, np.concatenate(
        [text_indices[is_subword] for _, is_subword in ngrams]
    )


class _Snippets(NamedTuple):
    texts: pa.Array
    labels: np.ndarray


def _sample_per_language(
    labelled_df: DataFrame, sample_size: int, excerpt_chars: int, max_languages: int
) -> list[Row]:
    """Collect a hash-based stratified sample, deriving each language's sampling rate from its total row count."""
    df = labelled_df.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    counts = df.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    if not counts:
        return []
    rates = F.create_map(
        *(
            F.lit(value)
            for lang, count in counts
            for value in (lang, sample_size / count)
        )
    )
    excerpts = df.filter(is_sampled(rates[F.col("lang")])).select(
        "lang", excerpt(excerpt_chars).alias("excerpt")
    )
    sample = (
        excerpts.distinct()
        .orderBy(F.xxhash64("excerpt", "lang"))
        .limit(2 * sample_size * len(counts))
        .collect()
    )
    return [row for row in sample if _LETTER.search(row.excerpt)]


def _generate_snippets(
    excerpts: Sequence[Sequence[str]],
    count_per_four_languages: int,
    rng: np.random.Generator,
) -> _Snippets:
    """Sample word spans of random length from the excerpts, round-robin across languages."""
    labels = np.arange(count_per_four_languages * max(len(excerpts), 4) // 4) % len(
        excerpts
    )
    texts = []
    for label, (excerpt_draw, length_draw, start_draw) in zip(
        labels.tolist(), rng.random((len(labels), 3)).tolist()
    ):
        words = excerpts[label][int(excerpt_draw * len(excerpts[label]))].split()
        length = min(len(words), round(2 ** (length_draw * _MAX_SNIPPET_LENGTH_LOG2)))
        start = int(start_draw * (len(words) - length + 1))
        texts.append(" ".join(words[start : start + length]))
    return _Snippets(pa.array(texts), labels)


def _train_sgd(
    snippets: _Snippets, num_languages: int, rng: np.random.Generator
) -> np.ndarray:
    """Run one epoch of mini-batch SGD with linear learning rate decay and return the subword logits.

    Embeddings are initialised to zero, so unseen subwords contribute nothing.
    """
    embeddings = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
    weights = rng.standard_normal((EMBEDDING_DIM, num_languages), np.float32)
    for start in range(0, len(snippets.labels), _BATCH):
        labels = snippets.labels[start : start + _BATCH]
        buckets, text_indices = hash_subwords(snippets.texts[start : start + _BATCH])
        active_buckets, column_indices = np.unique(buckets, return_inverse=True)
        frequencies = np.zeros((len(labels), len(active_buckets)), np.float32)
        np.add.at(frequencies, (text_indices, column_indices), 1)
        frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)

        mean_embeddings = frequencies @ embeddings[active_buckets]
        errors = _softmax(mean_embeddings @ weights)
        errors[np.arange(len(labels)), labels] -= 1
        errors *= _LEARNING_RATE * (1 - start / len(snippets.labels))
        embeddings[active_buckets] -= frequencies.T @ (errors @ weights.T)
        weights -= mean_embeddings.T @ errors / len(labels)
    return np.ascontiguousarray((embeddings @ weights).T)


def _calibrate(
    model: LanguageModel, snippets: _Snippets, rejection_rate: float
) -> LanguageModel:
    """Grid-search the logit scaling that minimises log loss, then set the threshold from the `rejection_rate` quantile.

    Some snippets, such as quotations, are not in their document's language. The loss accounts for this
    label noise, which would otherwise lower the scores of even unambiguous texts.
    """
    logits, counts = model.mean_logits(snippets.texts)
    logits, labels, counts = (
        logits[counts > 0],
        snippets.labels[counts > 0],
        counts[counts > 0],
    )

    def log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(logits, counts)[
            np.arange(len(labels)), labels
        ]
        return min(
            -np.log((1 - noise) * label_probs + noise / len(model.languages)).sum()
            for noise in _LABEL_NOISE
        )

    candidates = (
        replace(
            model, gain=gain, growth=growth, most_evidence=int(counts.max(initial=1))
        )
        for gain in np.geomspace(0.005, 2, 19).tolist()
        for growth in (0.0, 0.2, 0.4, 0.6, 0.8)
    )
    model = min(candidates, key=log_loss)
    scores = np.append(model.probabilities(logits, counts).max(axis=1), 1)
    return replace(
        model,
        min_score=float(
            np.clip(np.quantile(scores, rejection_rate), *_MIN_SCORE_RANGE)
        ),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
