import random
from collections import Counter

import numpy as np
import pytest

from fleetvitals.llm.arrays import splitmix64
from fleetvitals.llm.bloom import build_duplicate_filter
from fleetvitals.llm.line_dedup import remove_repeated_lines
from fleetvitals.workspace import materialize
from tests.llm.corpus import generate_text
from tests.support import values

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def brute_force(texts: list[str], min_documents: int, keep_first: bool) -> list[tuple]:
    def key(line: str) -> bytes:
        return line.encode().strip().lower()

    doc_counts = Counter(k for text in texts for k in set(map(key, text.split("\n"))))
    seen = set()
    rows = []
    for doc_id, text in enumerate(texts):
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            if (
                not key(line)
                or doc_counts[key(line)] < min_documents
                or (keep_first and key(line) not in seen)
            ):
                kept_lines.append(line)
            seen.add(key(line))
        rows.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return rows


@pytest.mark.parametrize(
    ("min_documents", "keep_first", "filter_bytes", "keys"),
    [
        (10, False, 1 << 20, 0),
        (10, False, 1 << 20, 1000),
        (2, True, 1 << 20, 0),
        (2, True, 1 << 20, 30),
        (1, True, 8, 0),
        (1, True, 8, 1000),
    ],
)
def test_matches_brute_force_across_filter_and_broadcast_sizes(
    documents, min_documents, keep_first, filter_bytes, keys
):
    rng = random.Random(5)
    shared_lines = [generate_text(rng, 4) for _ in range(40)] + [
        "",
        " \t",
        "Été",
        "éTÉ",
        "\N{NO-BREAK SPACE}",
    ]

    def generate_line() -> str:
        text = rng.choice(shared_lines) if rng.random() < 0.5 else generate_text(rng, 6)
        return rng.choice([text, text.upper(), f" {text}\r", f"\v{text}\f"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 12)))
        for _ in range(130)
    ]
    cleaned_df = remove_repeated_lines(
        documents(enumerate(texts)), min_documents, keep_first, 1, filter_bytes, keys
    )
    expected = brute_force(texts, min_documents, keep_first)
    assert values(cleaned_df, *RESULT_COLUMNS) == expected and any(
        row[3] for row in expected
    )


def test_bloom_filter_finds_all_duplicates_with_few_false_positives(spark):
    ids_df = spark.range(0, 60_000, numPartitions=5).union(
        spark.range(0, 60_000, 20, numPartitions=2)
    )
    duplicate_filter = build_duplicate_filter(
        ids_df, lambda batch: splitmix64(batch["id"].to_numpy()), 63_000, 1 << 20
    )
    is_candidate = duplicate_filter.may_contain(splitmix64(np.arange(60_000)))
    assert is_candidate[::20].all() and is_candidate.mean() < 0.05 + 0.01


@pytest.mark.parametrize("keys", [0, 1000])
def test_handles_edge_case_rows(documents, keys):
    long_text = "\n".join(f"line {number}\nmenu" for number in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "twice\na"),
        (3, "twice\na"),
        (3, "own\nMenu"),
        (None, "menu\nx\nx"),
        (4, long_text),
    ]
    cleaned_df = remove_repeated_lines(
        documents(rows), keep_first=False, max_broadcast_keys=keys
    )
    assert values(cleaned_df, *RESULT_COLUMNS) == [
        *[
            (None, "x\nx", 3, 1),
            (1, "", 1, 0),
            (2, "", 1, 0),
            (3, "", 2, 2),
            (3, "", 2, 2),
            (3, "own", 2, 1),
        ],
        (4, long_text.replace("\nmenu", ""), 60_000, 30_000),
    ]
    assert set(values(cleaned_df, "document.n_lines", "document.document")) == {
        ("clash", "clash")
    }


@pytest.mark.parametrize("keys", [0, 1, 2])
def test_documents_are_shuffled_only_when_keys_exceed_broadcast_limit(documents, keys):
    rows = [(1, "hot\nhot"), (2, "hot"), (3, "hot"), *[(None, "hot\nrare\nrare")] * 2]
    cleaned_df = remove_repeated_lines(
        materialize(documents(rows), "documents"), max_broadcast_keys=keys
    ).select(RESULT_COLUMNS)
    assert values(cleaned_df) == [
        *[(None, "rare", 3, 2)] * 2,
        (1, "hot", 2, 1),
        (2, "", 1, 1),
        (3, "", 1, 1),
    ]
    plan = cleaned_df._jdf.queryExecution().optimizedPlan().toString()
    assert ("Join" in plan) == (keys < 2)
    assert plan.count("losses_in(") == plan.count("split(") == 1


def test_handles_empty_input_and_blank_documents(documents):
    assert values(remove_repeated_lines(documents([]))) == []
    assert values(remove_repeated_lines(documents([(1, " \n")])), *RESULT_COLUMNS) == [
        (1, " \n", 2, 0)
    ]
