"""Toxicity lexicons: built-in word lists, and stems learnt from labelled examples in any language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.arrays import (
    HashIndex,
    changes,
    hash_spans,
    lengths_to_parent_indices,
    ranges,
)
from playtrail.llm.texts import Texts, Words, iter_batch_slices, map_texts

# Common English insults, profanity and threat words.
INSULTS = (
    "asshole assholes bastard bastards bitch bitches cretin disgusting dumb dumbass idiot idiotic idiots"
    " imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash worthless"
).split()
SWEARING = "bullshit crap damn fuck fucked fucker fucking piss shit shitty".split()
THREATS = "choke destroy die hate hurt kill murder punch stab strangle".split()
# Second-person pronouns in English, German, French and Spanish.
PRONOUNS = "you your yours yourself u du dich dir dein tu toi vous votre tú usted ustedes".split()

# Maps leetspeak digits to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457", b"oieast")
# A stem is a word prefix whose length in bytes is within these bounds.
_SHORTEST_STEM, _LONGEST_STEM = 4, 10

_MAX_CANDIDATES = 5000
_MAX_STEMS = 500
# Maximum number of distinct word forms counted per stem in one document.
_MAX_FORMS = 4
_MIN_EVIDENCE = 9.0
# Factor applied to a toxic document's weight for each selected stem it contains.
_EXPLAINED_WEIGHT = 0.2


def normalise_and_tokenize(column: pa.Array) -> tuple[Texts, Words]:
    """Lowercase the texts and decode leetspeak digits. Return the normalised texts and their words."""
    texts = Texts.of(pc.utf8_lower(column)).translated(_LEETSPEAK_TABLE)
    return texts, texts.plain_words()


def extract_stems(
    texts: Texts, words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every stem of the given words, return its word's position in ``word_indices`` and the stem hash."""
    starts = words.starts[word_indices]
    counts = (
        np.clip(words.ends[word_indices] - starts, _SHORTEST_STEM - 1, _LONGEST_STEM)
        - _SHORTEST_STEM
        + 1
    )
    parent_indices = lengths_to_parent_indices(counts)
    return parent_indices, hash_spans(
        texts.data, starts[parent_indices], ranges(starts + _SHORTEST_STEM, counts)
    )


class StemEvidence:
    """Candidate stem occurrences for a bounded set of examples, collected to the driver in ``doc_id`` order."""

    def __init__(self, examples: DataFrame) -> None:
        candidates = _candidate_stems(examples)
        text_length = F.length("text").alias("size")
        matches = _candidate_forms("text", candidates).alias("found")
        table = (
            examples.select("doc_id", "toxic", "fold", text_length, matches)
            .toArrow()
            .sort_by("doc_id")
        )
        self.toxic, self.folds, lengths = (
            table[name].to_numpy() for name in ("toxic", "fold", "size")
        )
        self._stems = candidates.hashes
        self._examples = pc.list_parent_indices(table["found"]).to_numpy()
        self._slots, self._forms = (
            field.to_numpy() for field in pc.list_flatten(table["found"]).flatten()
        )
        # Base rate: the expected fraction of a neutral stem's occurrences that fall in toxic examples.
        self._by_chance = (lengths[self.toxic].sum() + 1) / (lengths.sum() + 2)

    def select(self, train_mask: np.ndarray) -> HashIndex:
        """Greedily select the stems that best explain the toxic examples in ``train_mask``.

        Covered examples are downweighted, which suppresses words that only co-occur with a toxic one, as
        in a near-duplicate cluster. Each stem is scored by its log-likelihood ratio against the base rate.
        """
        weights = (self.toxic & train_mask).astype(float)
        selected = []
        clean_counts = self._weighted_forms(~self.toxic & train_mask)
        while len(selected) < min(_MAX_STEMS, len(self._stems)):
            toxic_counts = self._weighted_forms(weights)
            toxic_rate = np.clip(
                toxic_counts / np.maximum(toxic_counts + clean_counts, 1e-9),
                self._by_chance,
                1 - 1e-9,
            )
            scores = toxic_counts * np.log(toxic_rate / self._by_chance)
            scores += clean_counts * np.log((1 - toxic_rate) / (1 - self._by_chance))
            scores[selected] = 0
            if scores[best := int(scores.argmax())] < _MIN_EVIDENCE:
                break
            selected.append(best)
            weights[self._examples[self._slots == best]] *= _EXPLAINED_WEIGHT
        return HashIndex(self._stems[selected])

    def _weighted_forms(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._slots, self._forms * weights[self._examples], len(self._stems)
        )


def _candidate_stems(examples: DataFrame) -> HashIndex:
    """Return the stems in ``text`` most strongly associated with the ``toxic`` label."""

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                text_indices, stems, form_counts = _count_stem_forms(
                    batch["text"][batch_slice]
                )
                is_toxic = batch["toxic"][batch_slice].to_numpy(zero_copy_only=False)[
                    text_indices
                ]
                unique_stems, stem_indices = np.unique(stems, return_inverse=True)
                increments = {
                    "texts": is_toxic,
                    "toxic": form_counts * is_toxic,
                    "clean": form_counts * ~is_toxic,
                }
                sums = {
                    name: np.bincount(stem_indices, values).astype(np.int32)
                    for name, values in increments.items()
                }
                yield pa.record_batch({"stem": unique_stems.view(np.int64), **sums})

    counts = examples.select("text", "toxic").mapInArrow(
        count_stems, "stem long, texts int, toxic int, clean int"
    )
    top_stems = (
        counts.groupBy("stem")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "toxic", "clean")))
        .filter("texts >= 2 AND toxic >= clean")
        .orderBy(F.expr("pow(toxic, 3) / pow(toxic + clean, 2)").desc(), "stem")
        .limit(_MAX_CANDIDATES)
    )
    return HashIndex(
        np.array([row.stem for row in top_stems.collect()], np.int64).view(np.uint64)
    )


def _candidate_forms(text_col: str, candidates: HashIndex) -> Column:
    """Return a column listing each matched candidate stem's index (``slot``) and word form count (``forms``)."""
    return_type = pa.list_(pa.struct({"slot": pa.int16(), "forms": pa.int8()}))

    def match_stems(column: pa.Array) -> pa.Array:
        text_indices, stems, form_counts = _count_stem_forms(column, candidates)
        stem_indices = np.searchsorted(candidates.hashes, stems).astype(np.int16)
        matches = pa.StructArray.from_arrays(
            [stem_indices, form_counts.astype(np.int8)], ["slot", "forms"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(column) + 1)), matches
        )

    return map_texts(text_col, match_stems, return_type)


def _count_stem_forms(
    column: pa.Array, candidates: HashIndex | None = None
) -> tuple[np.ndarray, ...]:
    """Return the text index, stem hash and capped count of distinct word forms for each (text, stem) pair."""
    texts, words = normalise_and_tokenize(column)
    row_indices = lengths_to_parent_indices(words.counts)
    _, unique_indices = np.unique(
        words.hashes + row_indices.view(np.uint64), return_index=True
    )
    parent_indices, stems = extract_stems(texts, words, unique_indices)
    selection = candidates.find(stems)[0] if candidates else slice(None)
    stems, stem_indices = np.unique(stems[selection], return_inverse=True)
    packed_pairs = np.sort(
        row_indices[unique_indices[parent_indices[selection]]] << 32 | stem_indices
    )
    run_starts = np.flatnonzero(changes(packed_pairs))
    form_counts = np.minimum(np.diff(run_starts, append=len(packed_pairs)), _MAX_FORMS)
    return (
        packed_pairs[run_starts] >> 32,
        stems[packed_pairs[run_starts] & 0xFFFFFFFF],
        form_counts,
    )
