"""A byte-level BPE vocabulary in the format of the ``tokenizers`` library, for use inside tasks.

Such a tokenizer first splits text by a pattern, and merges never cross a split. Whatever the
context, the pattern splits where white space follows another character. The text between two such
points is here called a *word*; it has the same tokens alone as anywhere else.
"""

import json
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spendloom.llm.batches import (
    binary_array,
    flatten_binary_array,
    lengths_to_offsets,
    run_starts,
)

NO_TOKEN = -1
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_WORD_BYTES = 48


def read_vocabulary(path: str) -> tuple[str, pa.Array]:
    """A tokenizer file's definition, and the bytes that each token id spells."""
    definition = Path(path).read_text(encoding="utf-8")
    settings = json.loads(definition)
    if not _is_plain_byte_level(settings):
        raise ValueError(
            f"{path} is not a byte-level BPE with the usual splitting pattern"
        )
    # Tokens write visible bytes as themselves, and the others as the characters from 256 on.
    hidden = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_byte = dict(enumerate(hidden, 256))
    vocabulary = settings["model"]["vocab"].items()
    spellings = {
        number: token.translate(to_byte).encode("latin-1")
        for token, number in vocabulary
    }
    spellings |= {
        token["id"]: token["content"].encode() for token in settings["added_tokens"]
    }
    by_id = [spellings.get(number, b"") for number in range(max(spellings) + 1)]
    return definition, pa.array(by_id)


def _is_plain_byte_level(settings: dict) -> bool:
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    departures = [
        model["type"] != "BPE",
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        settings["normalizer"],
        splitter.get("type") != "ByteLevel",
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
    ]
    for token in settings["added_tokens"]:
        departures += [token["lstrip"], token["rstrip"], token["single_word"]]
        departures.append(not re.fullmatch("[!-~]+", token["content"]))
    return not any(departures)


def decode_to_bytes(ids: pa.Array, spellings: pa.Array) -> pa.Array:
    """The bytes of each list of ids. Null and unknown ids spell nothing."""
    flat = ids.flatten().fill_null(NO_TOKEN).to_numpy()
    known = pa.array(flat, mask=(flat < 0) | (flat >= len(spellings)))
    data, offsets = flatten_binary_array(spellings.take(known))
    return binary_array(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )


def find_word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The ends of the texts at ``offsets``, and the points inside them at which words meet."""
    spaces = np.flatnonzero((data == 0x20) | (data == 0x0A))
    last, second, third = (data.take(spaces - back, mode="clip") for back in (1, 2, 3))
    # White space beyond ASCII has two bytes, led by C2, or three, led by E1, E2 or E3.
    after_visible = (last > 0x20) & (second != 0xC2) & ((third < 0xE1) | (third > 0xE3))
    points = np.sort(np.concatenate([spaces[after_visible], offsets]), kind="stable")
    return points[run_starts(points)]


class Encoder:
    """Encodes many texts at once, and remembers a bounded number of words."""

    def __init__(self, definition: str, spellings: pa.Array):
        self.spellings = spellings
        self.id_type = np.min_scalar_type(len(spellings))
        self._lengths = np.diff(flatten_binary_array(spellings)[1])
        self._remembered: dict[bytes, bytes] = {}
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> np.ndarray:
        """Each text's tokens, as :meth:`laid_out` over the bytes of all the texts."""
        data, offsets = flatten_binary_array(texts)
        words = binary_array(data, find_word_offsets(data, offsets)).dictionary_encode()
        packed = self._packed_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return self.laid_out(
            flatten_binary_array(packed.take(words.indices))[0].view(np.int32)
        )

    def laid_out(self, ids: np.ndarray) -> np.ndarray:
        """For each byte that the ids spell, the token that starts there, or ``NO_TOKEN``."""
        starts = lengths_to_offsets(self._lengths[ids])
        tokens = np.full(starts[-1], NO_TOKEN, np.int32)
        tokens[starts[:-1]] = ids
        return tokens

    def _packed_ids(self, words: list[bytes]) -> pa.Array:
        """The ids of each word as packed 32-bit numbers."""
        packed = list(map(self._remembered.get, words))
        new = [place for place, ids in enumerate(packed) if ids is None]
        if len(self._remembered) > _MAX_CACHED_WORDS:
            self._remembered.clear()
        for place, ids in zip(new, self._tokenized([words[place] for place in new])):
            packed[place] = ids
            if len(words[place]) <= _MAX_CACHED_WORD_BYTES:
                self._remembered[words[place]] = ids
        return pa.array(packed, pa.binary())

    def _tokenized(self, words: list[bytes]) -> list[bytes]:
        """Words are run together wherever they stay words, since each text costs extra."""
        joined = b"".join(words)
        offsets = lengths_to_offsets(list(map(len, words)))
        meetings = find_word_offsets(np.frombuffer(joined, np.uint8), offsets[:0])
        cuts = [0, *offsets[1:][~np.isin(offsets[1:], meetings)].tolist()]
        texts = [joined[start:end].decode() for start, end in pairwise(cuts)]
        (encoding,) = self._tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        firsts = np.searchsorted(lengths_to_offsets(self._lengths[ids]), offsets)
        return binary_array(ids.view(np.uint8), firsts * ids.itemsize).to_pylist()
