"""Find credentials in texts: fixed patterns first, and a conditional random field for what they miss."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.llm.crf import ChainCrf
from playtrail.llm.sampling import sample_bottom_k
from playtrail.llm.secret_examples import ExampleGenerator
from playtrail.llm.secret_features import FEATURE_COUNT, Tokens
from playtrail.llm.texts import map_texts, sanitise_text

# For each kind, a pattern whose last group is the secret, and the fewest characters that it must have.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
CRF_KIND = "crf"
PLACEHOLDER = "[SECRET]"

_OUTSIDE, _BEGIN, _INSIDE = _LABELS = range(3)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_EXCERPT_CHARS = 100

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScanner:
    """Tags every token as the beginning, the inside or the outside of a secret."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls, docs: DataFrame | None = None, sample_size: int = 2000, seed: int = 0
    ) -> SecretScanner:
        """Train on ``sample_size`` short texts with invented secrets and look-alikes put into them.

        Up to two thirds are excerpts of the ``text`` of as many ``docs``, which teach the tagger what is
        usual there; whatever the patterns find in them counts as secret too. Null and empty texts are
        passed over, copies count once, and without documents all the texts are invented.
        """
        hosts = (
            _sample_excerpts(docs, 2 * sample_size // 3, seed)
            if docs is not None
            else []
        )
        writer = ExampleGenerator(seed)
        examples = [
            writer.example(host) for host in hosts + [None] * (sample_size - len(hosts))
        ]
        column = pa.array([text for text, _ in examples], pa.string())
        matched = ([span[1:] for span in spans] for spans in match_patterns(column))
        secrets = [planted + spans for (_, planted), spans in zip(examples, matched)]

        tokens = Tokens(column)
        places = tokens.texts.code_point_spans(tokens.words.starts, tokens.words.ends)
        labels = np.zeros(len(tokens.words.starts), np.int64)
        for token, (row, start, end) in enumerate(places):
            first = next(
                (first for first, stop in secrets[row] if first < end and start < stop),
                None,
            )
            if first is not None:
                labels[token] = _INSIDE if first < start else _BEGIN
        features = np.array(list(tokens.features()), np.int64)
        return cls(
            ChainCrf.fit(
                features, labels, tokens.words.offsets, (len(_LABELS), FEATURE_COUNT)
            )
        )

    def spans(self, text: Column | str, *, whole_matches: bool = False) -> Column:
        """The secrets of a whole text: ``kind``, and ``start`` and exclusive ``end`` in code points.

        All matches of the ``PATTERNS`` are there, even if they overlap. The tagger adds, as kind ``crf``,
        its spans that lie within none of them. They are ordered by start, and ties by kind as listed. Null
        and empty texts give an empty array. An assignment's span is its value, or with ``whole_matches``
        all from its keyword on.
        """

        def scan(column: pa.Array) -> pa.Array:
            return pa.array(
                self.scan_batch(column, whole_matches=whole_matches), _SPANS_TYPE
            )

        return map_texts(text, scan, _SPANS_TYPE)

    def redact(self, text: Column | str, placeholder: str = PLACEHOLDER) -> Column:
        """The text with one ``placeholder`` for each stretch of secrets. Null stays null."""

        def replace(column: pa.Array) -> pa.Array:
            found = zip(column, self.scan_batch(column))
            changed = [
                _redact_spans(own.as_py(), spans, placeholder) if spans else None
                for own, spans in found
            ]
            return pa.array(changed, pa.string())

        # Only the texts that change travel back.
        return F.coalesce(map_texts(text, replace, pa.string()), text)

    def scan_batch(
        self, column: pa.Array, *, whole_matches: bool = False
    ) -> list[list[Span]]:
        """The spans of each of some texts, for use inside a task."""
        found = match_patterns(column, whole_matches=whole_matches)
        for row, start, end in self.tag_batch(column):
            found[row].append((CRF_KIND, start, end))
        return [list(_drop_covered_crf_spans(spans)) for spans in found]

    def tag_batch(self, column: pa.Array) -> list[tuple[int, int, int]]:
        """The tagger's own spans in some texts, as (text, start, end)."""
        tokens = Tokens(column)
        words = tokens.words
        labels = np.append(self.crf.decode(tokens.features(), words.offsets), _OUTSIDE)
        continues = (labels == _INSIDE) & (np.roll(labels, 1) != _OUTSIDE)
        continues[words.offsets] = False
        secret = labels != _OUTSIDE
        firsts = np.flatnonzero(secret & ~continues)
        lasts = np.flatnonzero(secret & ~np.roll(continues, -1))
        return list(
            tokens.texts.code_point_spans(words.starts[firsts], words.ends[lasts])
        )


def match_patterns(
    column: pa.Array, *, whole_matches: bool = False
) -> list[list[Span]]:
    """Per text, each pattern's leftmost matches that do not overlap, without those that are too short.

    A span covers only the secret within a match, unless ``whole_matches`` are asked for.
    """
    group = 0 if whole_matches else 1
    found: list[list[Span]] = [[] for _ in range(len(column))]
    for kind, (pattern, least) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, column[row].as_py(), re.ASCII)
            found[row] += [
                (kind, *match.span(group))
                for match in matches
                if len(match[1]) >= least
            ]
    return found


def _drop_covered_crf_spans(spans: list[Span]) -> Iterator[Span]:
    reached = 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != CRF_KIND or end > reached:
            yield kind, start, end
        reached = max(reached, end)


def _sample_excerpts(docs: DataFrame, count: int, seed: int) -> list[str]:
    lot = F.xxhash64("text", F.lit(seed))
    start = F.pmod(lot, F.greatest(F.length("text") - _EXCERPT_CHARS, F.lit(1))) + 1
    excerpt = F.substr(sanitise_text("text"), start, F.lit(_EXCERPT_CHARS))
    excerpts = docs.filter(F.col("text") != "").select(
        lot.alias("lot"), excerpt.alias("text")
    )
    drawn = sample_bottom_k(excerpts, F.col("lot"), count, docs.count())
    return list(dict.fromkeys(row.text for row in drawn.collect()))


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    kept, reached = [], -1
    for _, start, end in spans:
        if start > reached:
            kept.append(text[max(reached, 0) : start])
        reached = max(reached, end)
    return placeholder.join([*kept, text[reached:]])
