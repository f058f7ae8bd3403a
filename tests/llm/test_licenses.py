"""Test license detection against direct template matching."""

from random import Random

import pyarrow as pa
import pytest

from playtrail.llm.license_templates import TEMPLATES
from playtrail.llm.licenses import ROWS_PER_BAND, LicenseScanner, compute_band_count
from tests.builders import collect_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, words


def scan_license_names(scanner, texts):
    results = scanner.scan_batch(pa.array(texts)).to_pylist()
    return [[match["license"] for match in matches] for matches in results]


def test_detects_every_template_at_any_offset_without_matching_similar_licenses():
    scanner = LicenseScanner()
    for name, variants in TEMPLATES.items():
        comments = [variant.upper().replace(" ", "\n# ", 2) for variant in variants]
        texts = [
            f"{generate_text(n, n)}\n# {comment} {generate_text(9)}"
            for comment in comments
            for n in range(0, 70, 7)
        ]
        assert scan_license_names(scanner, texts) == [[name]] * len(texts)


def test_edited_passages_match_iff_containment_meets_threshold():
    def get_shingles(tokens):
        return set(zip(tokens, tokens[1:], tokens[2:]))

    rng, texts, expected = Random(0), [], []
    templates = {f"L{size}": words(size, size) for size in (12, 20, 35, 67, 130, 400)}
    for n in range(300):
        name, template = rng.choice(list(templates.items()))
        passage = [word if rng.random() > 0.07 else "other" for word in template]
        texts.append(" ".join([*words(n, -n), *passage, *words(50, 1000 + n)]))
        containment = len(get_shingles(template) & get_shingles(passage)) / len(
            get_shingles(template)
        )
        expected.append([name] * (containment >= 0.8))
    scanner = LicenseScanner(
        {name: [" ".join(template)] for name, template in templates.items()}
    )
    assert (
        scan_license_names(scanner, texts) == expected
        and 50 < sum(map(len, expected)) < 250
    )


@pytest.mark.parametrize("similarity", [0.1, 0.3, 0.9])
def test_band_count_is_minimal_for_target_recall(similarity):
    num_bands = compute_band_count(similarity, 0.999)
    miss_prob = 1 - similarity**ROWS_PER_BAND
    assert miss_prob**num_bands <= 0.001 < miss_prob ** (num_bands - 1)


def test_edge_case_rows_have_no_licenses_and_spans_use_code_point_offsets(spark):
    text = f"{LONG_TEXT} Released under the MIT License. İ “All rights reserved.”"
    docs = documents(spark, [(1, text), *EDGE_CASE_ROWS])
    matches_by_id = dict(
        collect_tuples(docs, "doc_id", LicenseScanner().matches("text"))
    )
    matched_texts = [
        text[match["start"] : match["end"]] for match in matches_by_id.pop(1)
    ]
    assert matched_texts == ["under the MIT License", "All rights reserved"]
    assert all(matches == [] for matches in matches_by_id.values())
    assert not collect_tuples(docs.limit(0), LicenseScanner().matches("text"))
    with pytest.raises(ValueError):
        LicenseScanner({"MIT": ["MIT License"]})
