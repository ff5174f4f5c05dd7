import random
from itertools import pairwise, product

import numpy as np
import pytest
import tokenizers

from fleetvitals.llm.hilbert import hilbert_keys
from fleetvitals.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import (
    ENGLISH_SYLLABLES,
    SPANISH_SYLLABLES,
    generate_text,
    tokenizer_file,
)
from tests.support import values

PLACEMENT_COLUMNS = [
    "sequence_id",
    "offset",
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "token_ids",
]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("separator", [1, 70_000])
def test_packs_each_token_once_and_fills_sequences_for_edge_case_rows(
    documents, separator
):
    rng = random.Random(1)
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file())
    rows = [(doc_id, generate_text(rng, rng.randrange(90))) for doc_id in range(40)]
    rows += [
        (40, None),
        (41, ""),
        (None, "no id"),
        (42, generate_text(rng, 20_000)),
        rows[5],
    ]
    chunks_df = pack_documents(documents(rows), tokenizer_file(), 64, separator)

    position, unpacked = 0, []
    for sequence_id, offset, doc_id, start, length, doc_tokens, ids in values(
        chunks_df, *PLACEMENT_COLUMNS
    ):
        unpacked += [] if start else [(doc_id, doc_tokens, [])]
        assert (sequence_id, offset, start) == (
            *divmod(position, 64),
            len(unpacked[-1][2]),
        ) and 0 < length <= 64 - offset
        unpacked[-1][2].extend(np.frombuffer(ids, "<u4").tolist())
        position += length
    expected = [
        (doc_id, [*reference_tokenizer.encode(text or "").ids, separator])
        for doc_id, text in rows
    ]
    assert sorted(unpacked, key=str) == sorted(
        ((doc_id, len(ids), ids) for doc_id, ids in expected), key=str
    )

    sequences = values(
        assemble_sequences(chunks_df, 64, padding_id=7), "sequence_id", "token_ids"
    )
    expected_tokens = [token for _, _, ids in unpacked for token in ids] + [7] * (
        -position % 64
    )
    assert (
        np.frombuffer(b"".join(ids for _, ids in sequences), "<u4").tolist()
        == expected_tokens
    )


def test_similar_documents_are_adjacent_regardless_of_partitioning(documents):
    rng = random.Random(2)
    topics = [
        ENGLISH_SYLLABLES[:10],
        ENGLISH_SYLLABLES[10:],
        SPANISH_SYLLABLES[:10],
        SPANISH_SYLLABLES[10:],
    ]
    rows = [
        (doc_id, generate_text(rng, 150, topics[doc_id % 4])) for doc_id in range(200)
    ]
    packed, repartitioned = (
        values(
            pack_documents(documents(rows, n), tokenizer_file(), 512, 1),
            *PLACEMENT_COLUMNS,
        )
        for n in (1, 5)
    )
    assert packed == repartitioned
    doc_order = [doc_id for _, _, doc_id, start, *_ in packed if start == 0]
    assert np.mean([left % 4 == right % 4 for left, right in pairwise(doc_order)]) > 0.9


def test_handles_empty_input(documents):
    assert values(pack_documents(documents([]), tokenizer_file(), 64, 1)) == []
