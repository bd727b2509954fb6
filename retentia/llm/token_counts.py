"""Word-piece counts by greedy longest match, in one pass over each word.

The vocabulary is a trie whose nodes carry a failure link and the number of
pieces that following it completes.  When the next byte has no arc, the
matcher adds that number and goes on from the linked node; it never steps back
in the word and never builds a piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

CACHED_WORDS = 400_000
#: Marks the start of a word, as the vocabulary's word-initial pieces do.
WORD_START = b" "


def read_ranks(text: str) -> list[bytes]:
    """The pieces of a rank file: a base64 piece and its rank on each line."""
    return [base64.b64decode(line.split()[0]) for line in text.splitlines() if line.strip()]


class LongestMatch:
    """Counts the pieces that greedy longest match cuts a word into."""

    def __init__(self, pieces: list[bytes]):
        arcs: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in arcs[node]:
                    arcs[node][byte] = len(arcs)
                    arcs.append({})
                    whole.append(False)
                node = arcs[node][byte]
            whole[node] = node != 0
        self.arcs, self.link, self.popped = arcs, [-1] * len(arcs), [0] * len(arcs)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in arcs[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    back, done = self.link[parent], self.popped[parent]
                    while back >= 0 and byte not in arcs[back]:
                        done += self.popped[back]
                        back = self.link[back]
                    if back >= 0:
                        self.link[node], self.popped[node] = arcs[back][byte], done
            level = below

    def count(self, word: bytes) -> int:
        """Pieces in ``word``; one, for an unknown word, if some byte can't be matched."""
        arcs, link, popped = self.arcs, self.link, self.popped
        node = found = 0
        for byte in word:
            while byte not in arcs[node]:
                found += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = arcs[node][byte]
        while node > 0:
            found += popped[node]
            node = link[node]
        return found if node == 0 else 1


def count_tokens(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Words and word pieces of every text: doc_id, n_words, n_tokens.

    Needs ``doc_id`` and ``text`` (null counts as empty); other columns are
    ignored.  Words are separated by ASCII white space; each is matched with
    ``WORD_START`` in front.  ``pieces`` is the vocabulary.  Rows that repeat a
    doc_id are counted one by one; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, known = LongestMatch(shared.value), {}
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text").cast(pa.binary()):
                parts = (text.as_py() or b"").split()
                if len(known) > CACHED_WORDS:
                    known = {}
                for word in {w for w in parts if w not in known}:
                    known[word] = matcher.count(WORD_START + word)
                words.append(len(parts))
                tokens.append(sum(map(known.__getitem__, parts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_words", "n_tokens"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(per_task, f"doc_id {id_type}, n_words long, n_tokens long")
