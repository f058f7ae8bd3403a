"""Strict parsing of JSON string columns."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playtrail.operators.batches import bounded_batches
from playtrail.operators.reuse import with_columns_once

_ELEMENTS = pa.schema(
    {"name": pa.string(), "position": pa.int64(), "element": pa.string()}
)
_PUNCTUATION = re.compile(r"[ \t\n\r]*([\[,\]]?)[ \t\n\r]*")


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str, data_type: str = "variant"
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``, which is null unless the text is exactly one JSON value.

    Spark's parser stops after the first value, so it would accept concatenated arrays or JSON Lines
    and silently drop the rest. The text is therefore parsed, once, as ``[text,sentinel]`` and is
    valid only if the sentinel is the second element. The sentinel is the hash of the text, so the
    text cannot contain it by accident.
    """
    sentinel = F.xxhash64(json_col)
    wrapped = F.concat(
        F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    is_valid = F.try_variant_get("_sealed", "$[1]", "long") == sentinel
    return (
        with_columns_once(df, _sealed=F.try_parse_json(wrapped))
        .withColumn(
            output_col,
            F.when(is_valid, F.try_variant_get("_sealed", "$[0]", data_type)),
        )
        .drop("_sealed")
    )


def array_elements(text: str) -> Iterator[tuple[int, str | None]]:
    """Yield the 1-based position and raw text of each element of a JSON array of any size.

    Spark's built-in functions reformat numbers and store an array in a single size-limited value. If the
    text is not exactly one array, or an object has duplicate keys, only ``(0, None)`` is yielded. Empty
    input yields nothing.
    """
    try:
        offsets = _element_edges(text) if text else ()
    except (ValueError, RecursionError):
        yield 0, None
    else:
        yield from enumerate(
            (text[start:end] for start, end in zip(offsets[0::2], offsets[1::2])), 1
        )


def split_arrays(df: DataFrame, name_col: str, json_col: str) -> DataFrame:
    """Explode JSON arrays into rows of ``name``, ``position`` and ``element``, using ``array_elements``."""

    def iter_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for name, json_text in zip(batch[0].to_pylist(), batch[1]):
                yield from (
                    (name, *element) for element in array_elements(json_text.as_py())
                )

    return df.select(name_col, F.make_valid_utf8(json_col).alias(json_col)).mapInArrow(
        lambda batches: bounded_batches(iter_elements(batches), _ELEMENTS),
        from_arrow_schema(_ELEMENTS),
    )


def _element_edges(text: str) -> array:
    """Return each element's start and end offsets, flattened. Raise ``ValueError`` unless given one array."""
    decoder = json.JSONDecoder(
        object_pairs_hook=_require_distinct_keys,
        parse_constant=_reject_json,
        parse_int=len,
        parse_float=len,
    )
    offsets = array("q")
    delimiter = _PUNCTUATION.match(text)
    if delimiter[1] != "[":
        _reject_json("anything but an array")
    if text.startswith("]", delimiter.end()):
        delimiter = _PUNCTUATION.match(text, delimiter.end())
    while delimiter[1] == ("," if offsets else "["):
        _, end = decoder.raw_decode(text, delimiter.end())
        offsets.extend((delimiter.end(), end))
        delimiter = _PUNCTUATION.match(text, end)
    if delimiter[1] != "]" or delimiter.end() != len(text):
        _reject_json("text after an element")
    return offsets


def _require_distinct_keys(pairs: list[tuple]) -> None:
    if len(dict(pairs)) < len(pairs):
        _reject_json("a repeated key")


def _reject_json(description: str) -> None:
    raise ValueError(f"{description} is not allowed")
