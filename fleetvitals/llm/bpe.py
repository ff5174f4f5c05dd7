"""Encode and decode documents with a byte-level BPE vocabulary."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetvitals.llm.arrays import (
    to_binary_array,
    to_list_array,
    list_lengths,
    lengths_to_offsets,
)
from fleetvitals.llm.batches import MEGABYTE, select_document_texts, map_batches
from fleetvitals.llm.bpe_merges import WORD_END, BacktrackingEncoder

# Each distinct word is encoded once per batch, so larger batches save work but use more memory.
ENCODING_BATCH_BYTES = 4 * MEGABYTE

# Byte-level vocabularies map these bytes to the same code point, and the rest to consecutive ones from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)

# A tokenizer pipeline that lowercases and drops whitespace, so each word can be encoded independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# In that pipeline, common Latin, Greek or Cyrillic letters followed by this punctuation split into two pre-tokens.
_PLAIN_LETTERS_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]*$"
_PLAIN_PUNCTUATION = '!"#$%&()*+,-./:;=?@[]^_`{|}~'


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(doc_id, token_ids)`` for each row of ``documents(doc_id, text)``, without a shuffle.

    The ids match the ``tokenizers`` library's output for the same file with no special tokens added and no
    truncation or padding. Texts of any length are encoded in full; null or empty text produces no ids. Rows are
    independent: null and duplicate ``doc_id`` values pass through, other columns are ignored, and empty input
    produces empty output.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(Tokenizer(tokenizer_path))
    return map_batches(
        select_document_texts(documents),
        lambda batch: (batch["doc_id"], tokenizer.value.encode(batch["text"])),
        "doc_id bigint, token_ids array<int>",
        ENCODING_BATCH_BYTES,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(doc_id, token_ids, text)`` for each row of ``encoded_df(doc_id, token_ids)``, without a shuffle.

    The text matches the ``tokenizers`` library's output with special tokens kept. Null and unknown token ids are
    skipped, and a null list decodes to an empty string. Rows are independent, and other columns are ignored.
    """
    offset_table = encoded_df.sparkSession.sparkContext.broadcast(
        OffsetTable(tokenizer_path)
    )
    return map_batches(
        encoded_df.select(
            F.col("doc_id").cast("bigint"), F.col("token_ids").cast("array<int>")
        ),
        lambda batch: (*batch.columns, offset_table.value.decode(batch["token_ids"])),
        "doc_id bigint, token_ids array<int>, text string",
    )


class Tokenizer:
    """Splits texts into pre-tokens as configured in a tokenizer file, encoding each distinct one once per batch."""

    def __init__(self, path: str):
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        spec = json.loads(hf_tokenizer.to_str())
        self.vocabulary_size = max(hf_tokenizer.get_vocab().values()) + 1
        self._encoder = _build_encoder(spec, self.vocabulary_size)
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._is_wordwise = (
            (spec["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and spec["pre_tokenizer"].get("pretokenizers") == _WORDWISE_PRE_TOKENIZERS
            and all(re.fullmatch(r"<\S+>", token) for token in self._added)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._is_wordwise:
            return self._encode_any(texts)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        letters = pc.ascii_rtrim(words.dictionary, _PLAIN_PUNCTUATION)
        is_plain = pc.match_substring_regex(letters, _PLAIN_LETTERS_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded_plain = self._encode_plain(
            words.dictionary.filter(is_plain), letters.filter(is_plain)
        )
        encoded = pa.concat_arrays(
            [encoded_plain, self._encode_any(words.dictionary.filter(~is_plain))]
        )
        encoded_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(encoded_plain) + np.cumsum(~is_plain)
            ).astype(np.int32)
            - 1
        )
        return _concat_lists(
            encoded.take(encoded_indices[words.indices.to_numpy()]),
            lengths_to_offsets(list_lengths(word_lists)),
        )

    def _encode_plain(self, words: pa.Array, letters: pa.Array) -> pa.ListArray:
        punctuation_lengths = pc.subtract(
            pc.binary_length(words), pc.binary_length(letters)
        ).to_numpy()
        lowercased = pc.utf8_lower(words)
        lengths = np.column_stack(
            [
                pc.binary_length(lowercased).to_numpy() - punctuation_lengths,
                punctuation_lengths,
            ]
        ).ravel()
        pre_tokens = to_binary_array(
            lengths_to_offsets(lengths),
            np.frombuffer(lowercased.buffers()[2] or b"", np.uint8),
        )
        return _concat_lists(
            self._encode_pieces(pre_tokens), np.arange(0, len(pre_tokens) + 1, 2)
        )

    def _encode_any(self, texts: pa.Array) -> pa.ListArray:
        """Split out added tokens and encode the remaining text using the configured normalizer and pre-tokenizer."""
        pre_tokens = []
        added_ids = []
        order = []
        offsets = [0]
        for text in texts.to_pylist():
            for segment in self._added_pattern.split(text):
                if segment in self._added:
                    added_ids.append([self._added[segment]])
                    order.append(-len(added_ids))
                    continue
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                    order.append(len(pre_tokens))
                    pre_tokens.append(
                        pre_token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
                    )
            offsets.append(len(order))
        encoded = self._encode_pieces(pa.array(pre_tokens, pa.binary()))
        encoded = pa.concat_arrays([encoded, pa.array(added_ids[::-1], encoded.type)])
        return _concat_lists(
            encoded.take(np.arange(len(encoded))[order]), np.array(offsets)
        )

    def _encode_pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        distinct = pre_tokens.dictionary_encode()
        return self._encoder.encode(distinct.dictionary).take(distinct.indices)


class OffsetTable:
    """A contiguous buffer of token bytes with an offset per token id, so decoding only copies byte ranges."""

    def __init__(self, path: str):
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        if not isinstance(hf_tokenizer.decoder, tokenizers.decoders.ByteLevel | None):
            raise ValueError("only a byte-level decoder, or none, is supported")
        tokens = [
            hf_tokenizer.id_to_token(token_id)
            for token_id in range(max(hf_tokenizer.get_vocab().values()) + 1)
        ]
        # Without a decoder, tokens are output as they appear in the vocabulary, joined by spaces.
        self._separator, to_bytes = (
            (b" ", str.encode)
            if hf_tokenizer.decoder is None
            else (b"", _token_to_bytes)
        )
        token_bytes = [to_bytes(token or "") for token in tokens]
        self._offsets = lengths_to_offsets([len(value) for value in token_bytes])
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = np.append(np.diff(self._offsets) > 0, False)[
            np.clip(ids, -1, len(self._offsets) - 1)
        ]
        tokens = to_binary_array(self._offsets, self._bytes).take(ids[is_known])
        token_lists = to_list_array(
            lengths_to_offsets(is_known)[lengths_to_offsets(list_lengths(id_lists))],
            tokens,
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(token_lists, self._separator).to_pylist()
        ]


def _token_to_bytes(name: str) -> bytes:
    return (
        name.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        if all(ord(c) in _CODEPOINT_TO_BYTE for c in name)
        else name.encode()
    )


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets`` into a single list."""
    return to_list_array(lists.offsets.to_numpy()[group_offsets], lists.values)


def _build_encoder(spec: dict, vocabulary_size: int) -> BacktrackingEncoder:
    model = spec["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported_options = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    if any(unsupported_options):
        raise ValueError(
            "dropout, subword prefixes, ignored merges and options of added tokens are not supported"
        )
    vocabulary = model["vocab"]
    suffix = model["end_of_word_suffix"]
    alphabet = {
        byte: vocabulary[chr(codepoint)]
        for codepoint, byte in _CODEPOINT_TO_BYTE.items()
    }
    if suffix:
        alphabet |= {
            WORD_END + byte: vocabulary[chr(codepoint) + suffix]
            for codepoint, byte in _CODEPOINT_TO_BYTE.items()
        }
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in model["merges"]
    ]
    return BacktrackingEncoder(alphabet, merges, vocabulary_size)
