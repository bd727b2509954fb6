"""Fast token ids for tokenizers that treat each word on its own."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

CACHED_WORDS = 100_000
#: Text that is taken apart at once.
SLICE_BYTES = 4 << 20
PUNCTUATION = ".,;:!?"
#: Letters that have a single letter as their lower case and that no clean-up changes.
LETTERS = "A-Za-zÀ-ÖØ-öø-į"
PLAIN_CORE = f"^[{LETTERS}]*$"
PLAIN_WORD = f"^(?P<core>[{LETTERS}]*)(?P<tail>[{PUNCTUATION}]?)$"


class WordEncoder:
    """Ids of whole texts, put together from the ids of their words.

    For tokenizers that drop white space, ignore case and separate letters
    from punctuation, so that a text's ids are those of its words in order.
    Each different word of a slice of texts is looked up once.  Words are kept in two
    generations: when the newer one is full it replaces the older, so memory is bounded
    and frequent words stay.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        spell = ByteLevel(add_prefix_space=False, use_regex=False)
        # The model's own alphabet spells out bytes; ASCII letters stand for themselves.
        self.spelled = {i: spell.pre_tokenize_str(chr(i))[0][0] for i in range(ord("À"), ord("į") + 1)}
        self.tails = pa.array(["", *PUNCTUATION])
        self.tail_ids = pa.array(self._whole(["", *PUNCTUATION]), pa.large_binary())

    def _whole(self, words: list[str]) -> list[bytes]:
        """Ids of any words, by way of the tokenizer's clean-up."""
        return [array("I", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _plain(self, word: str) -> bytes:
        """Ids of a lower-case word of plain letters, which need no clean-up."""
        spelled = word if word.isascii() else word.translate(self.spelled)
        return array("I", [token.id for token in self.model.tokenize(spelled)]).tobytes()

    def _learn(self, words: list[str], plain: list[bool]) -> None:
        """Make sure that all ``words`` are in the newer generation."""
        known, older, others = self.known, self.older, []
        for word, is_plain in zip(words, plain):
            if word in known:
                continue
            if word in older:
                known[word] = older[word]
            elif is_plain:
                known[word] = self._plain(word)
            else:
                others.append(word)
        known.update(zip(others, self._whole(others)))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Ids of each of these different words."""
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        parts = pc.extract_regex(words, PLAIN_WORD)
        # Only words that differ in more than case and a mark at their end are looked up.
        cores = pc.coalesce(pc.utf8_lower(pc.struct_field(parts, "core")), words).dictionary_encode()
        different = cores.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(different, pc.match_substring_regex(cores.dictionary, PLAIN_CORE).to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(list(map(self.known.__getitem__, different)), pa.large_binary())
        tails = pc.index_in(pc.struct_field(parts, "tail").fill_null(""), self.tails)
        return pc.binary_join_element_wise(ids.take(cores.indices), self.tail_ids.take(tails), pa.scalar(b"", pa.large_binary()))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text (none null) as little-endian unsigned 32-bit numbers."""
        size = pc.binary_length(texts).to_numpy().astype(np.int64).cumsum()
        starts = np.flatnonzero(np.diff(size // SLICE_BYTES, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)]):
            split = pc.split_pattern(pc.replace_substring(texts.slice(start, end - start), "\n", " "), " ")
            words = split.flatten().dictionary_encode()
            ids = self._encode_words(words.dictionary).take(words.indices)
            # The ids of all words lie one after another; a text's begin where its first word's do.
            bounds = np.frombuffer(ids.buffers()[1], np.int64)[split.offsets.to_numpy()].tolist()
            joined = ids.buffers()[2]
            for first, last in zip(bounds, bounds[1:]):
                yield joined[first:last].to_pybytes()
