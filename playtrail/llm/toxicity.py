"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The features are the densities of given and learnt lexicons, how near their words stand to a second
person, and the rates of capitals, punctuation and disguised spelling. Everything that is learnt is
cross-fitted: an example's features come from a lexicon that has not seen it, and the isotonic
calibration from trees that have not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.arrays import HashIndex, lengths_to_parent_indices
from playtrail.llm.boosting import BoostedTrees, IsotonicCalibrator
from playtrail.llm.lexicons import (
    INSULTS,
    PRONOUNS,
    SWEARING,
    THREATS,
    StemEvidence,
    normalise_and_tokenize,
    extract_stems,
)
from playtrail.llm.sampling import sample_bottom_k
from playtrail.llm.texts import (
    Texts,
    iter_batch_slices,
    hash_words,
    map_texts,
    sanitise_text,
)
from playtrail.sources.scratch import ScratchTable

# Of two features that split the examples equally well, a tree takes the earlier one.
FEATURES = (
    "offensive_count",
    "offensive_density",
    "insult_density",
    "learnt_density",
    "swearing_density",
    "threat_density",
    "second_person_proximity",
    "words",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_FOLDS = 5
_BUILT_IN_PAIRS = 10
_OTHER, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _EXCLAMATION, _MASK = range(7)


@dataclass(frozen=True)
class ToxicityModel:
    """Learnt stems, the trees over ``FEATURES``, and their calibration."""

    stems: HashIndex
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, sample_size: int = 20_000
    ) -> ToxicityModel:
        """Learn from at most ``sample_size`` documents that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

        The sample is drawn by a hash of the id, and only its features are collected. Null ids and null
        labels teach nothing. Repeated ids and copies of a text are one example, which is toxic if any of
        its labels says so. Other columns are ignored. A few built-in examples are always added, so with few
        labels or none, the given insults still count as toxic and other texts do not.
        """
        examples = ScratchTable(_examples(docs, labels, sample_size))
        evidence = StemEvidence(examples.rows)
        *by_fold, stems = (
            evidence.select(evidence.folds != fold) for fold in range(_FOLDS + 1)
        )
        labelled = (
            _cross_fitted_features(examples.rows, by_fold),
            evidence.toxic,
            evidence.folds,
        )
        examples.remove()

        rows, toxic, folds = map(np.concatenate, zip(labelled, _built_in_examples()))
        margins = np.zeros(len(rows))
        for fold in range(_FOLDS):
            held_out = folds == fold
            margins[held_out] = BoostedTrees.fit(
                rows[~held_out], toxic[~held_out]
            ).margins(rows[held_out])
        return cls(
            stems, BoostedTrees.fit(rows, toxic), IsotonicCalibrator.fit(margins, toxic)
        )

    def score(self, text: Column | str) -> Column:
        """The chance that a whole text is toxic, from its text alone. Null counts as empty."""
        return map_texts(text, self.score_batch, pa.float64())

    def score_batch(self, column: pa.Array) -> pa.Array:
        """The score of each of some texts, for use inside a task."""
        return pa.array(
            self.calibration(self.trees.margins(dense_features(column, self.stems)))
        )


def dense_features(column: pa.Array, stems: HashIndex) -> np.ndarray:
    """A row of ``FEATURES`` for each text."""
    return np.column_stack(
        [*_word_features(column, stems), *_character_features(column)]
    )


def _word_features(column: pa.Array, stems: HashIndex) -> list[np.ndarray]:
    texts, words = normalise_and_tokenize(column)
    rows = lengths_to_parent_indices(words.counts)
    counts = np.maximum(words.counts, 1)
    encoded = pa.array(words.hashes).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    which = encoded.indices.to_numpy()
    one_place = np.empty(len(distinct), np.int64)
    one_place[which] = np.arange(len(which))

    holders, hashes = extract_stems(texts, words, one_place)
    learnt = np.zeros(len(distinct), bool)
    learnt[holders[stems.find(hashes)[0]]] = True
    lists = (INSULTS, SWEARING, THREATS, PRONOUNS)
    insults, swearing, threats, pronouns = (
        np.isin(distinct, hash_words(listed)) for listed in lists
    )

    def count(kind: np.ndarray) -> np.ndarray:
        return np.bincount(rows[kind[which]], minlength=len(texts))

    # The nearest pair of a pronoun and a hostile word stands side by side among all words of those kinds.
    notable = np.flatnonzero((insults | learnt | swearing | threats | pronouns)[which])
    pairs = np.flatnonzero(
        np.diff(pronouns[which[notable]]) & (np.diff(rows[notable]) == 0)
    )
    proximity = np.zeros(len(texts))
    np.maximum.at(proximity, rows[notable[pairs]], 1 / np.diff(notable)[pairs])

    offensive = count(insults | learnt)
    densities = (count(kind) / counts for kind in (insults, learnt, swearing, threats))
    return [offensive, offensive / counts, *densities, proximity, words.counts]


def _character_features(column: pa.Array) -> list[np.ndarray]:
    texts = Texts.of(column)
    data = texts.data
    classes = texts.classes(_character_class)
    is_letter = (classes == _LOWER) | (classes == _UPPER)
    # A digit or a masking sign between letters, as in "id1ot" and "sc*m", or one letter three times.
    inner = slice(1, -1)
    masks = (classes == _DIGIT) | (classes == _MASK)
    tripled = is_letter[inner] & (data[inner] == data[:-2]) & (data[inner] == data[2:])
    disguised = np.zeros(len(data), bool)
    disguised[inner] = (masks[inner] & is_letter[:-2] & is_letter[2:]) | tripled
    kinds = (
        classes == _UPPER,
        classes >= _PUNCTUATION,
        classes == _EXCLAMATION,
        disguised,
    )
    counts = (
        np.diff(np.searchsorted(np.flatnonzero(kind), texts.offsets)) for kind in kinds
    )
    return [count / np.diff(texts.offsets) for count in counts]


def _character_class(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    if character.isalnum():
        return _DIGIT
    if character.isspace():
        return _OTHER
    return (
        _EXCLAMATION
        if character in "!?"
        else _MASK if character in "*@$#" else _PUNCTUATION
    )


def _built_in_examples() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features, labels and folds of plain texts of many lengths, with and without insults."""
    sizes = np.arange(1, _BUILT_IN_PAIRS + 1)
    plain = ["Some plain words. " * size**2 for size in sizes]
    insulting = [text + " ".join(INSULTS[:size]) for text, size in zip(plain, sizes)]
    features = dense_features(pa.array(plain + insulting), HashIndex(hash_words([])))
    return features, np.repeat([False, True], len(sizes)), np.tile(sizes % _FOLDS, 2)


def _examples(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """The sample: ``doc_id``, ``text``, ``toxic`` and ``fold``."""
    labelled = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("int") == 1).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    chosen = sample_bottom_k(
        labelled, F.xxhash64("doc_id"), sample_size, labelled.count()
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min(sanitise_text("text")).alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.bool_or("toxic").alias("toxic"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)))
    )


def _cross_fitted_features(
    examples: DataFrame, stems_by_fold: list[HashIndex]
) -> np.ndarray:
    """The examples' features in order of id, each with the stems of its fold."""

    def describe(arriving: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arriving:
            for fold, stems in enumerate(stems_by_fold):
                own = rows.filter(pc.equal(rows["fold"], fold))
                for batch in iter_batch_slices(own["text"]):
                    features = pa.array(list(dense_features(own["text"][batch], stems)))
                    yield pa.record_batch(
                        [own["doc_id"][batch], features], names=["doc_id", "features"]
                    )

    schema = f"doc_id {examples.schema['doc_id'].dataType.simpleString()}, features array<double>"
    features = (
        examples.mapInArrow(describe, schema).toArrow().sort_by("doc_id")["features"]
    )
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURES))
