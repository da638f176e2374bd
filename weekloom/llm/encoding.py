"""Encode text to token ids using a `tokenizers` vocabulary file, caching encoded words on each worker."""

import json
import os
import re
from array import array
from itertools import pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from weekloom.llm.batches import to_binary_array, to_bytes_and_offsets

ID_BYTES = 4
# Number of text bytes to encode at a time.
ENCODING_SLICE_BYTES = 1 << 20

# Split pattern used by tokenizers that drop whitespace and add end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# The word cache uses about 80 MB per worker.
_REMEMBERED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 40


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path to `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def _build_split_table(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table, indexed by little-endian byte pair, of whether all supported patterns split the pair.

    They split before a space or newline that follows non-whitespace, and between an ASCII letter and
    an ASCII non-letter, unless the pair occurs inside a special token.
    """
    split_table = np.zeros((256, 256), bool)
    spaces = [
        *(chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()),
        "\u180e",
    ]
    split_table[list(b" \n")] = ~np.isin(
        range(256), [space.encode()[-1] for space in spaces]
    )
    split_table[:128] |= np.outer(~_IS_LETTER[:128], _IS_LETTER)
    for token in (*special_tokens, *map(str.swapcase, special_tokens)):
        for prev_byte, next_byte in pairwise(token.encode()):
            split_table[next_byte, prev_byte] = False
    return split_table.ravel()


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _splits_into_words(config: dict) -> bool:
    """Return whether the tokenizer is known to split text left to right and encode each part independently."""
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    regex_steps = [
        step
        for step in pre_tokenizers
        if step.get("use_regex") or step.get("pattern") == {"Regex": _WORD_PATTERN}
    ]
    return (
        len(regex_steps) == 1
        and all(
            (step in regex_steps or step["type"] == "ByteLevel")
            for step in pre_tokenizers
        )
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<[\w|/-]+>", token["content"], re.ASCII)
            for token in config["added_tokens"]
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_normalization_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map a leading space and each Latin, Greek or Cyrillic letter to its normalized, pre-tokenized form.

    These letters never combine or split a word, so words made of them can be preprocessed one character at a time.
    """

    def preprocess(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    words_by_letter = {
        letter: preprocess(f"a{letter}a")
        for letter in map(chr, range(0x530))
        if letter.isalpha()
    }
    letter_map = {
        letter: words[0][1:-1]
        for letter, words in words_by_letter.items()
        if len(words) == 1
    }
    return letter_map | {" ": preprocess(" a")[0][:-1]}


class Encoder:
    """Produces the same ids as `Tokenizer.encode` without added special tokens, truncation or padding.

    The vocabulary is loaded on construction and serialized with the encoder, so executors do not need the file.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        if not _splits_into_words(config):
            raise ValueError(
                f"{path} does not split text into words in a way known to be safe to cut"
            )
        self.tokenizer = Tokenizer.from_str(
            json.dumps(config | {"post_processor": None})
        )
        # Maximum distance at which a split can affect tokenization: one special token, or a contraction such as 'll.
        self.reach = 3 + max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self._cuts = _build_split_table(
            [token["content"] for token in config["added_tokens"]]
        )
        normalization_map = _build_normalization_map(self.tokenizer)
        self._spellings = str.maketrans(normalization_map)
        letters = "".join(filter(str.isalpha, normalization_map))
        self._plain_word = re.compile(f" ?[{letters}]+")
        self._wide_letters = np.frombuffer(
            letters.lstrip(ascii_letters).encode(), "<u2"
        )
        self._known: dict[bytes, bytes] = {}

    def _encode_word(self, word: str) -> bytes:
        """Encode one word. Words of mapped letters skip to the BPE merges, a third of the full pipeline's cost."""
        if self._plain_word.fullmatch(word):
            ids = [
                token.id
                for token in self.tokenizer.model.tokenize(
                    word.translate(self._spellings)
                )
            ]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, cached_ids in enumerate(ids) if cached_ids is None]
        for i in cache_misses:
            ids[i] = self._encode_word(words[i].decode())
        if len(self._known) + len(cache_misses) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries first.
            for _ in range(min(len(cache_misses), len(self._known))):
                self._known.popitem()
        self._known.update(
            (words[i], ids[i])
            for i in cache_misses
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        return ids

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over all offsets, including the end, marking where both sides can be encoded independently."""
        data = data.copy()
        byte_pairs = np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=(1,))
        multibyte_starts = np.flatnonzero(data[:-1] >= 0xC0)
        # Mapped non-ASCII letters take two bytes and follow the same split rules as two ASCII letters.
        multibyte_starts = multibyte_starts[
            np.isin(byte_pairs[multibyte_starts], self._wide_letters, kind="table")
        ]
        data[multibyte_starts] = data[multibyte_starts + 1] = ord("a")
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1 : len(data)] = self._cuts.take(byte_pairs)
        # A single newline before a letter is also encoded separately.
        newlines = np.flatnonzero(is_split[:-2] & (data[:-1] == ord("\n")))
        is_split[newlines + 1] = _IS_LETTER[data[newlines + 1]]
        return is_split

    def last_safe_cut(self, text: str) -> int:
        """Return the last character offset where splitting `text` preserves its encoding, even if more text follows."""
        data = text.encode()
        return len(
            data[
                : np.flatnonzero(self._safe_cuts(np.frombuffer(data, np.uint8))).max(
                    initial=0
                )
            ].decode()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of little-endian uint32 token ids."""
        data, offsets = to_bytes_and_offsets(texts)
        is_split = self._safe_cuts(data)
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = to_binary_array(data, split_offsets).dictionary_encode()
        distinct_ids = pa.array(
            self._word_ids(words.dictionary.to_numpy(False).tolist()), pa.large_binary()
        )
        ids, word_offsets = to_bytes_and_offsets(distinct_ids.take(words.indices))
        return to_binary_array(
            ids, word_offsets[np.searchsorted(split_offsets, offsets)]
        )
