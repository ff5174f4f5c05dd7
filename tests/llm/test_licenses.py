import random
import textwrap
from functools import cache

import numpy as np
import pyarrow as pa

from fleetvitals.llm.alignment import align_around
from fleetvitals.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from fleetvitals.llm.licenses import TemplateIndex, scan_licenses, winnow
from tests.llm.corpus import SPANISH_SYLLABLES, generate_text
from tests.support import values

INDEX = TemplateIndex(COMMON_LICENSES)
FILLER = generate_text(random.Random(1), 60, SPANISH_SYLLABLES) + " 😀\n"


def found_in(text: str) -> list[tuple]:
    return [
        (license_id, coverage, text[start:end])
        for license_id, coverage, start, end in INDEX.scan(pa.array([text]), 0.75)[0]
    ]


def normalize_template_text(template: LicenseTemplate) -> str:
    return " ".join(template.text.replace("[", "").replace("]", "").split()).rstrip(".")


def test_uniquely_identifies_each_template_with_exact_span():
    for template in COMMON_LICENSES:
        assert found_in(f"{FILLER}{normalize_template_text(template)}. {FILLER}") == [
            (template.license_id, 1, normalize_template_text(template))
        ]


def test_reformatted_and_edited_license_has_partial_coverage():
    edited = (
        normalize_template_text(COMMON_LICENSES[0])
        .replace("free of charge, ", "")
        .replace("merge", "blend and also mix")
    )
    commented = "\n * ".join(
        textwrap.wrap(edited.upper().replace('"SOFTWARE"', "“SOFTWARE”"), 50)
    )
    [(license_id, coverage, span)] = found_in(FILLER + commented + " " + FILLER)
    assert (license_id, span) == ("MIT", commented) and 0.94 < coverage < 0.97


def test_ignores_text_that_only_resembles_a_license():
    near_miss_text = "Released under the Acme License. All rights end. Licensed under the Apache License, Version 1.0"
    assert found_in(FILLER + near_miss_text) == []


def test_matches_do_not_cross_document_boundaries():
    assert INDEX.scan(pa.array(["All rights", "reserved"]), 0.75) == [[], []]


def test_winnowing_keeps_a_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(1).integers(0, 1 << 60, 1000), 4)
    assert np.diff([-1, *positions, 1000]).max() <= 4 and len(positions) < 500


def test_wide_band_matches_full_alignment_score():
    @cache
    def reference_score(template: str, text: str) -> int:
        if not template or not text:
            return 0
        diagonal_score = reference_score(template[1:], text[1:]) + (
            2 if template[0] == text[0] else -1
        )
        return max(
            0,
            diagonal_score,
            reference_score(template[1:], text) - 1,
            reference_score(template, text[1:]) - 1,
        )

    rng = random.Random(2)
    for _ in range(100):
        template, text = ("".join(rng.choices("abc", k=12)) for _ in range(2))
        expected = reference_score(
            template[:5][::-1], text[:4][::-1]
        ) + reference_score(template[5:], text[4:])
        assert align_around(template, text, 5, 4, band=12).score == expected


def test_handles_edge_case_rows_and_custom_templates(documents):
    templates = [
        LicenseTemplate("first", "Free for [all] readers"),
        LicenseTemplate("tied", "free for all readers"),
    ]
    long_text = "x " * 500_000 + "Free for all readers"
    rows = [
        (1, None),
        (2, ""),
        (None, "free for all readers, FREE FOR ALL"),
        (3, long_text),
        (3, long_text),
    ]
    trailing_match = (3, [("first", 1, 1_000_000, 1_000_020)])
    expected = [
        (None, [("first", 1, 0, 20), ("first", 0.75, 22, 34)]),
        (1, []),
        (2, []),
        trailing_match,
        trailing_match,
    ]
    assert values(scan_licenses(documents(rows), templates)) == expected
    assert values(scan_licenses(documents([]))) == []
