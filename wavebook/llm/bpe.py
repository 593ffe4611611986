"""Byte-level BPE encoding and decoding of documents, using a ``tokenizer.json`` vocabulary.

Rows are processed independently in one pass without a shuffle, so document ids, ties and duplicates
do not affect the result. Null text is encoded as an empty string. Text is never truncated.
"""

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavebook import storage
from wavebook.llm.bpe_merges import Merges, merge_words
from wavebook.llm.columns import expand_struct
from wavebook.llm.text_batches import (
    TextBatch,
    split_by_size,
    apply_text_udf,
    to_struct_array,
)

# Byte-level pre-tokenizer pattern that splits text into words. Merges never cross word boundaries.
_PRETOKENIZER_TEMPLATE = (
    r"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers assigned after Unicode 16, which the tokenizers library treats as symbols.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CHAR_RANGES = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CODE_POINTS
)
_FULL_PRETOKENIZER = regex.compile(
    _PRETOKENIZER_TEMPLATE.format(
        L=rf"[\pL--[{_RECENT_CHAR_RANGES}]]", N=rf"[\pN--[{_RECENT_CHAR_RANGES}]]"
    )
)
# Faster equivalent for text that contains none of those characters.
_COMMON_PRETOKENIZER = regex.compile(_PRETOKENIZER_TEMPLATE.format(L=r"\pL", N=r"\pN"))

# Words are deduplicated per batch before merging, so larger batches repeat less work.
_BATCH_BYTES = 1 << 20
_BATCH_TOKENS = 1 << 20


class Tokenizer(NamedTuple):
    """A byte-level BPE tokenizer: id-to-bytes and byte-to-id tables, merges and added tokens."""

    spellings: pa.BinaryArray
    byte_ids: np.ndarray
    merges: Merges
    added: dict[str, int]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Added tokens in the text map directly to their ids."""
        words, text_offsets = self._split(texts)
        encoded_words = words.dictionary_encode()
        word_bytes = encoded_words.dictionary.cast(pa.binary())
        _, offsets, data = word_bytes.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(word_bytes) + 1)
        byte_ids = self.byte_ids[np.frombuffer(data, np.uint8, offsets[-1])]
        merged = merge_words(pa.ListArray.from_arrays(offsets, byte_ids), self.merges)

        added_ids = pa.array(
            [[token_id] for token_id in self.added.values()], merged.type
        )
        added_indices = pc.index_in(
            encoded_words.dictionary, pa.array(list(self.added), pa.string())
        )
        tokens = pc.coalesce(added_ids.take(added_indices), merged).take(
            encoded_words.indices
        )
        return pa.ListArray.from_arrays(
            tokens.offsets.take(text_offsets), tokens.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings))
        )
        offsets = np.cumsum(
            [0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32
        )
        token_bytes = pa.ListArray.from_arrays(
            offsets, self.spellings.take(valid_ids).fill_null(b"")
        )
        byte_strings = pc.binary_join(token_bytes, pa.scalar(b"")).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def _split(self, texts: pa.Array) -> tuple[pa.StringArray, list[int]]:
        """Pre-tokenize texts into a flat array of words and added tokens, with per-text offsets."""
        longest_first = sorted(self.added, key=len, reverse=True)
        added_token_pattern = "|".join(map(regex.escape, longest_first)) or "(?!)"
        added_token_regex = regex.compile(f"({added_token_pattern})")
        has_recent_chars = pc.any(
            pc.match_substring_regex(texts, f"[{_RECENT_CHAR_RANGES}]")
        ).as_py()
        pretokenizer = _FULL_PRETOKENIZER if has_recent_chars else _COMMON_PRETOKENIZER
        words, offsets = [], [0]
        for text in texts.to_pylist():
            for segment in added_token_regex.split(text):
                words += (
                    [segment]
                    if segment in self.added
                    else pretokenizer.findall(segment)
                )
            offsets.append(len(words))
        return pa.array(words, pa.string()), offsets


def load_tokenizer(path: str) -> Tokenizer:
    """Load a byte-level BPE tokenizer, ignoring truncation, padding and post-processor settings."""
    with storage.open_file(path) as stream:
        spec = json.loads(stream.read())
    _validate_byte_level_spec(spec)
    vocabulary = spec["model"]["vocab"]
    added_tokens = {
        token["content"]: token["id"] for token in spec.get("added_tokens", [])
    }

    # The file stores printable bytes as themselves and maps the rest to code points from 256 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(non_printable)}

    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocabulary.items()
        if token not in added_tokens
    }
    id_to_bytes |= {
        token_id: content.encode() for content, token_id in added_tokens.items()
    }
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in spec["model"]["merges"]
    ]
    pair_keys = [
        Merges.key(vocabulary[left], vocabulary[right]) for left, right in pairs
    ]
    merged_ids = np.array([vocabulary[left + right] for left, right in pairs], np.int32)
    return Tokenizer(
        spellings=pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        ),
        byte_ids=np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        ),
        merges=Merges(pd.Index(pair_keys, np.int64), merged_ids),
        added=added_tokens,
    )


def encode_documents(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize ``text`` into a ``token_ids`` array column, without adding BOS or EOS tokens."""
    ids = apply_text_udf(
        lambda batch: tokenizer.encode(batch.texts), "array<int>", _BATCH_BYTES
    )
    return docs_df.withColumn("token_ids", ids)


def decode_documents(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``, keeping added tokens. Null decodes to ``''``."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from map(
                tokenizer.decode, split_by_size(ids, ids.value_lengths(), _BATCH_TOKENS)
            )

    return df.withColumn("decoded_text", F.arrow_udf(decode, "string")("token_ids"))


def encode_and_decode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``packed_ids`` and the corresponding ``decoded_text`` in a single Python UDF pass.

    The ids are packed as little-endian uint32, the format that trainers memory-map.
    """

    def round_trip_batch(batch: TextBatch) -> pa.StructArray:
        ids = tokenizer.encode(batch.texts)
        packed = [row.values.to_numpy().astype("<u4").tobytes() for row in ids]
        return to_struct_array(
            packed_ids=pa.array(packed), decoded_text=tokenizer.decode(ids)
        )

    output_schema = "packed_ids binary, decoded_text string"
    return expand_struct(
        docs_df, apply_text_udf(round_trip_batch, output_schema, _BATCH_BYTES)
    )


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pretokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = [
        model.get("type", "BPE") != "BPE",
        pretokenizer.get("type") != "ByteLevel",
        pretokenizer.get("add_prefix_space"),
        not pretokenizer.get("use_regex", True),
        spec.get("normalizer"),
        *map(model.get, model_options),
        *(
            token.get(option)
            for token in spec.get("added_tokens", [])
            for option in token_options
        ),
    ]
    if any(unsupported):
        raise ValueError("Only plain byte-level BPE vocabularies are supported")
