import random
import time
from functools import cache

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetvitals.llm.bpe import (
    OffsetTable,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from fleetvitals.llm.bpe_merges import BacktrackingEncoder
from tests.llm.corpus import SPANISH_SYLLABLES, generate_text, table, tokenizer_file
from tests.support import values

VOCABULARIES = ["word_bpe_49k", "byte_bpe_50k"]
EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "'s",
    "'LL",
    "İ",
    "ΟΔΟΣ",
    "é",
    "12",
    "...",
    "</w>",
    "aaa",
    "😀",
]


@cache
def tools(name: str) -> tuple:
    path = tokenizer_file(name)
    return Tokenizer(path), OffsetTable(path), tokenizers.Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    tokenizer, offset_table, reference = tools(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = tokenizer.encode(pa.array(texts))
    assert encoded.to_pylist() == expected
    assert offset_table.decode(encoded) == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_STRINGS, "<|endoftext|>"]) | st.text(max_size=4)
        ).map("".join),
        min_size=1,
    )
)
def test_matches_reference_tokenizer_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


def test_plain_word_fast_path_matches_reference_for_each_character():
    assert_matches_reference_tokenizer(
        "word_bpe_49k",
        [f"{c} a{c} {c}b a{c}. a.{c} a{c}s" for c in map(chr, range(0x530))],
    )


def test_backtracking_matches_sequentially_applied_merges():
    rng = random.Random(3)
    for _ in range(40):
        vocab, merges = [b"a", b"b", b"c"], []
        for _ in range(25):
            left, right = rng.choices(range(len(vocab)), k=2)
            if all(merge[:2] != (left, right) for merge in merges):
                merges.append((left, right, len(vocab)))
                vocab.append(vocab[left] + vocab[right])
        pieces = [b"".join(rng.choices(vocab, k=rng.randrange(60))) for _ in range(300)]
        expected = []
        for piece in pieces:
            tokens = "".join(f"<{byte - ord('a')}>" for byte in piece)
            for left, right, merged in merges:
                tokens = tokens.replace(f"<{left}><{right}>", f"<{merged}>")
            expected.append(
                [
                    int(token)
                    for token in tokens.replace("<", " ").replace(">", " ").split()
                ]
            )
        encoder = BacktrackingEncoder(
            {ord("a") + token: token for token in range(3)}, merges, len(vocab)
        )
        assert encoder.encode(pa.array(pieces)).to_pylist() == expected


def test_tokenizes_very_long_words_in_linear_time():
    start_time = time.process_time()
    assert_matches_reference_tokenizer(
        "word_bpe_49k",
        ["a" * 300_001, "".join(random.Random(1).choices("abe", k=300_000))],
    )
    assert time.process_time() - start_time < 20


def test_edge_case_rows_round_trip(documents):
    path = tokenizer_file("byte_bpe_50k")
    long_text = generate_text(random.Random(2), 50_000, SPANISH_SYLLABLES)
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, " Twice\n"),
        (3, " Twice\n"),
        (4, long_text),
    ]
    decoded_df = decode_documents(encode_documents(documents(rows), path), path)
    reference = tools("byte_bpe_50k")[2]
    assert values(decoded_df) == [
        (doc_id, reference.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert values(decode_documents(encode_documents(documents([]), path), path)) == []


def test_decoding_skips_invalid_token_ids(spark):
    encoded_df = table(
        spark,
        "doc_id bigint, token_ids array<int>",
        [(1, None), (2, [320, None, -7, 10**6, 49407])],
    )
    assert values(decode_documents(encoded_df, tokenizer_file()), "text") == [
        ("",),
        ("a</w> <|endoftext|>",),
    ]
