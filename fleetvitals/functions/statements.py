"""Column expressions for the SQL text of running batches."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetvitals.functions.numbers import int_div

PREVIEW_LENGTH = 200
END_OF_BATCH = -1

_UTF16 = "UTF-16LE"
# High-byte ranges of the leading and trailing UTF-16 code units in a surrogate pair.
_HIGH_SURROGATE_RANGE = (b"\xd8", b"\xdb")
_LOW_SURROGATE_RANGE = (b"\xdc", b"\xdf")

# Applied in order: string literals, numbers, whitespace, lists of placeholders.
_NORMALIZATION_RULES = (
    (r"'[^']*'", "?"),
    (r"(?<![a-z0-9_])[0-9]++(?![a-z_])", "?"),
    (r"[ \t\r\n]+", " "),
    (r"\?[?,. ]*\?", "?"),
)


def preview(batch_text: Column | str) -> Column:
    return F.substring(batch_text, 1, PREVIEW_LENGTH)


def encode_utf16(text: Column | str) -> Column:
    """Encode text as UTF-16LE, the encoding that statement byte offsets refer to."""
    return F.encode(text, _UTF16)


def extract_statement(
    batch_bytes: Column, start_offset: Column, end_offset: Column
) -> Column:
    """Extract the text between two inclusive byte offsets of a UTF-16 batch.

    Offsets may exceed the text length, and surrogate pairs split by an offset are dropped. Returns null if
    any argument is null, or if the start offset or the length is negative.
    """
    start_offset = start_offset.cast("bigint")
    end_offset = end_offset.cast("bigint")
    num_code_units = int_div(end_offset - start_offset, 2) + 1
    num_bytes = F.length(batch_bytes)
    start = F.least(int_div(start_offset, 2) * 2, num_bytes)
    end = F.least(start + num_code_units * 2, num_bytes)

    def surrogate_size_at(
        position: Column, surrogate_range: tuple[bytes, bytes]
    ) -> Column:
        high_byte = F.substring(batch_bytes, position.cast("int"), 1)
        return F.when(high_byte.between(*surrogate_range), 2).otherwise(0)

    aligned_start = start + surrogate_size_at(start + 2, _LOW_SURROGATE_RANGE)
    length = F.greatest(
        end - surrogate_size_at(end, _HIGH_SURROGATE_RANGE) - aligned_start, F.lit(0)
    )
    statement_bytes = F.substring(
        batch_bytes, (aligned_start + 1).cast("int"), length.cast("int")
    )
    return F.when(
        (start_offset >= 0) & (num_code_units >= 0), F.decode(statement_bytes, _UTF16)
    )


def fingerprint(statement: Column | str) -> Column:
    """Normalize a statement: lowercase it, collapse whitespace, and replace each literal or literal list with ``?``."""
    normalized = F.translate(statement, string.ascii_uppercase, string.ascii_lowercase)
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.trim(normalized)
