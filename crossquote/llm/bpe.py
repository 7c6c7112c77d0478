"""Encode texts into token ids and decode them, using byte-level BPE tokenizers defined in JSON files.

The file is read on the driver, and its lookup tables are serialised with the tasks. The ``tokenizers``
library handles normalisation and pre-tokenization; BPE encoding and decoding are implemented here.
"""

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, make_valid_utf8
from tokenizers import Tokenizer

from crossquote.llm.arrays import (
    lengths_to_offsets,
    get_list_offsets,
    build_list_array,
    pack_binary_array,
    unpack_binary_array,
)
from crossquote.llm.backtracking import WordEncoder
from crossquote.llm.batches import compute_columns_in_slices
from crossquote.llm.corpus import sanitised_text

_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 40


def get_default_tokenizer_path() -> str:
    """Return the path in ``TOKENIZER_DIR`` of the default tokenizer (lower-casing, with an end-of-word suffix)."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _read_tokenizer(path: str | None) -> dict:
    """Load a tokenizer spec, raising ``ValueError`` if it uses unsupported settings."""
    spec = json.loads(Path(path or get_default_tokenizer_path()).read_text("utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    step_types = [
        step.get("type") for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    ]
    unsupported = {
        "models other than byte-level BPE": model["type"] != "BPE"
        or "ByteLevel" not in step_types,
        "decoders other than ByteLevel": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
        "spaces in special tokens": any(
            " " in token["content"] for token in spec["added_tokens"]
        ),
        **{
            name: model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        },
        **{
            name: any(token[name] for token in spec["added_tokens"])
            for name in ("single_word", "lstrip", "rstrip")
        },
    }
    if violations := [name for name, is_used in unsupported.items() if is_used]:
        raise ValueError(f"Not supported in a tokenizer: {', '.join(violations)}.")
    return spec


class _WordCache(dict):
    """Memoisation cache for short words, cleared when it reaches its size limit."""

    def __init__(self, func: Callable):
        self._function = func

    def __missing__(self, word):
        result = self._function(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = result
        return result


def _make_pre_tokenizer(spec: dict) -> Callable[[str], list[str]]:
    """Build a function that splits a text segment into normalised words in the vocabulary's byte-level alphabet."""
    tokenizer = Tokenizer.from_str(json.dumps(spec))
    normaliser = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer

    def pre_tokenize(text: str) -> list[str]:
        return [
            word
            for word, _ in pre_tokenizer.pre_tokenize_str(
                normaliser.normalize_str(text) if normaliser else text
            )
        ]

    probes = ["aB", "'s", " cd", ",", " e"]
    if [[word] for word in pre_tokenize("".join(probes))] != [
        pre_tokenize(probe) for probe in probes
    ]:
        raise ValueError(
            "Not supported in a tokenizer: words other than runs of letters."
        )

    # Fast path: most segments are a space plus Latin letters, a single word that can be translated per character.
    latin_letters = [
        char
        for char in map(chr, range(0x250))
        if char.isalpha() and len(pre_tokenize(f"a{char}a")) == 1
    ]
    translation_table = {
        ord(char): pre_tokenize(f"{char}a")[0][:-1] for char in [" ", *latin_letters]
    }
    is_latin_word = re.compile(f" ?[{''.join(latin_letters)}]+").fullmatch
    return lambda text: (
        [text.translate(translation_table)]
        if is_latin_word(text)
        else pre_tokenize(text)
    )


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, punctuation: str
) -> np.ndarray:
    """Find safe split points: before a space next to a visible character, and between a letter and ``punctuation``."""
    is_punctuation = np.isin(np.arange(256), list(punctuation.encode()))
    is_letter = (data | 32) - np.uint8(97) < 26
    is_visible = data - np.uint8(33) < 94
    is_space = data == 32
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[1:-1] |= (
        is_visible[:-1] & is_space[1:] | is_letter[:-1] & is_punctuation[data[1:]]
    )
    return np.flatnonzero(is_boundary)


def _make_text_encoder(spec: dict) -> Callable[[pa.Array], list[pa.Array]]:
    """Build a batch encoder that splits texts into short segments and caches their ids, since most segments repeat."""
    model = spec["model"]
    pre_tokenize = _make_pre_tokenizer(spec)
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    encoder = WordEncoder(model["vocab"], merges, model.get("end_of_word_suffix") or "")
    special_tokens = {
        token["content"]: array("i", [token["id"]]).tobytes()
        for token in spec["added_tokens"]
    }
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )
    punctuation = "".join(set(string.punctuation).difference(*special_tokens))
    word_cache = _WordCache(lambda word: array("i", encoder.encode(word)).tobytes())

    def encode_segment(segment: bytes) -> bytes:
        ids = []
        for part in special_pattern.split(segment.decode()):
            ids += (
                [special_tokens[part]]
                if part in special_tokens
                else [word_cache[word] for word in pre_tokenize(part)]
            )
        return b"".join(ids)

    segment_cache = _WordCache(encode_segment)

    def encode(texts: pa.Array) -> list[pa.Array]:
        data, offsets = unpack_binary_array(texts)
        boundaries = _find_word_boundaries(data, offsets, punctuation)
        segments = pack_binary_array(data, boundaries).dictionary_encode()
        encoded = list(
            map(
                segment_cache.__getitem__,
                segments.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        segment_tokens = build_list_array(
            np.frombuffer(b"".join(encoded), np.int32), lengths_to_offsets(token_counts)
        ).take(segments.indices)
        return [
            build_list_array(
                segment_tokens.flatten(),
                get_list_offsets(segment_tokens)[np.searchsorted(boundaries, offsets)],
            )
        ]

    return encode


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the code points from U+0100 up to the bytes they encode. Visible Latin-1 bytes represent themselves."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {256 + i: byte for i, byte in enumerate(remapped_bytes)}


def _make_text_decoder(spec: dict) -> Callable[[pa.Array], list[pa.Array]]:
    unicode_to_byte = _build_unicode_to_byte_map()
    separator = b"" if spec["decoder"] else b" "
    id_to_bytes = {
        token_id: (
            token.translate(unicode_to_byte).encode("latin-1")
            if spec["decoder"]
            else token.encode()
        )
        for token, token_id in spec["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    vocab_bytes = b"".join(tokens)
    offsets = lengths_to_offsets(np.array([len(token) for token in tokens]))

    def decode(sequences: pa.ListArray) -> list[pa.Array]:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(offsets) - 1)
        token_lists = build_list_array(
            pack_binary_array(vocab_bytes, offsets).take(ids[is_known]),
            lengths_to_offsets(is_known)[get_list_offsets(sequences)],
        )
        return [pc.binary_join(token_lists, separator)]

    return decode


def _cast_decoded_to_string(df: DataFrame) -> DataFrame:
    return df.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each row's text into token ``ids`` without truncation. Null or empty text yields an empty array.

    Special tokens are not added, but any that appear in the text are encoded. ``tokenizer_path`` is the
    JSON file of a tokenizer that splits words at spaces, and defaults to `get_default_tokenizer_path`.

    Duplicate rows are preserved, empty input yields no rows, and a ``keep`` column named ``ids`` is overwritten.
    """
    return compute_columns_in_slices(
        docs,
        [sanitised_text()],
        _make_text_encoder(_read_tokenizer(tokenizer_path)),
        "ids array<int>",
        keep,
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``decoded`` text column.

    If the tokenizer has no decoder, the raw tokens are joined with spaces. Null and
    unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ids = coalesce("ids", F.array())
    return _cast_decoded_to_string(
        compute_columns_in_slices(
            df,
            [ids],
            _make_text_decoder(_read_tokenizer(tokenizer_path)),
            "decoded binary",
            keep,
        )
    )


def encode_and_decode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute ``ids`` and ``decoded`` as in `encode_texts` and `decode_ids`, using one Python worker per task."""
    spec = _read_tokenizer(tokenizer_path)
    encode = _make_text_encoder(spec)
    decode = _make_text_decoder(spec)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        (ids,) = encode(texts)
        return [ids, *decode(ids)]

    return _cast_decoded_to_string(
        compute_columns_in_slices(
            docs, [sanitised_text()], round_trip, "ids array<int>, decoded binary", keep
        )
    )
