"""FracMinHash (scaled MinHash) text sketches, using only built-in Spark functions.

A sketch holds every shingle hash in the lowest ``1 / scale`` of the hash range. Whether a shingle is
retained does not depend on the surrounding text. Sketches therefore preserve subsets and unions of
shingle sets, and a short text can be checked for containment in a sketch of any size. Sketches are
only comparable if they use the same ``scale`` and ``shingle_words``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.operators.joins import salted_join

SCALE = 8
SHINGLE_WORDS = 5

_HASH_RANGE = 1 << 63
_HEX_DIGITS = 16


def compute_sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the retained shingle hashes of the full text, deduplicated and in ascending order.

    The text is lowercased and split on whitespace. A text shorter than ``shingle_words`` forms a single
    shingle. Null and empty texts produce an empty sketch, and very short texts may too.
    """
    return _sketch_from_hashes(_shingle_hashes(text, shingle_words), scale)


def compute_fingerprint(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the sketch of a text, falling back to its minimum hash if the sketch is empty.

    The fallback stops unrelated short texts from matching. The fingerprint is empty only if the text is null
    or has no words. Use ``downsample_sketch`` to convert it back to a sketch for merges and containment.
    """

    def sketch_or_min_hash(hashes: Column) -> Column:
        min_hash = F.array_min(hashes)
        return F.when(
            min_hash > _max_hash_for_scale(scale), F.array(min_hash)
        ).otherwise(_sketch_from_hashes(hashes, scale))

    return _evaluate_once(_shingle_hashes(text, shingle_words), sketch_or_min_hash)


def downsample_sketch(hashes: Column | str, scale: int) -> Column:
    """Downsample a sketch to a coarser ``scale``."""
    return F.filter(hashes, lambda value: value <= _max_hash_for_scale(scale))


def merge(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``. Returns null if ``query`` is empty."""
    return F.try_divide(F.size(F.array_intersect(reference, query)), F.size(query))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Equal sketches give 1, even if empty."""
    total_size = F.size(left) + F.size(right)
    intersection_size = F.size(F.array_intersect(left, right))
    return _evaluate_once(
        intersection_size,
        lambda count: F.when(total_size == 0, 1.0).otherwise(
            count / (total_size - count)
        ),
    )


def to_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a fingerprint string with 16 hex digits per hash."""
    hex_hashes = F.transform(
        hashes, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")
    )
    return F.lower(F.array_join(hex_hashes, ""))


def from_hex(hex_string: Column | str) -> Column:
    """Decode a hex fingerprint string into a sketch."""
    hex_hashes = F.regexp_extract_all(hex_string, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def merge_sketches_by_group(
    df: DataFrame, hashes: Column | str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Merge the sketches in each group. Returns one row per ``sketch_hash``, since group size is unbounded."""
    return df.select(*group_keys, F.explode(hashes).alias("sketch_hash")).distinct()


def estimate_containment(
    docs: DataFrame, hashes: Column | str, merged_sketch: DataFrame
) -> DataFrame:
    """Estimate the ``containment`` of each ``doc_id`` in a single sketch from ``merge_sketches_by_group``.

    Rows with the same id, including null, are aggregated together. An empty sketch gives null.
    """
    doc_hashes = docs.select("doc_id", F.explode_outer(hashes).alias("sketch_hash"))
    known_hashes = merged_sketch.select("sketch_hash", F.lit(True).alias("is_known"))
    match_ratio = F.try_divide(F.count("is_known"), F.count("sketch_hash"))
    return (
        salted_join(doc_hashes, known_hashes, ["sketch_hash"], "left")
        .groupBy("doc_id")
        .agg(match_ratio.alias("containment"))
    )


def _shingle_hashes(text: Column | str, shingle_words: int) -> Column:
    def hash_shingles(word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_hashes) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: _positive_hash(F.slice(word_hashes, start, shingle_words)),
        )
        return F.when(F.size(word_hashes) > 0, hashes).otherwise(F.array())

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0)
    return _evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), hash_shingles
    )


def _sketch_from_hashes(hashes: Column, scale: int) -> Column:
    return F.sort_array(F.array_distinct(downsample_sketch(hashes, scale)))


def _max_hash_for_scale(scale: int) -> int:
    return _HASH_RANGE // scale - 1


def _positive_hash(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 1)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return F.transform(F.array(value), func)[0]
