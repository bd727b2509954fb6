"""Word sequences that occur together more than their parts suggest.

Phrases are counted with suffix trees that are cut off below the longest phrase
and built apart from each other.  Every word position starts a suffix.  Suffixes
are dealt into groups by their first words, so that one group holds a whole
subtree, and a prefix whose words are so frequent that its subtree could exceed
a group's memory is told apart by further words.  A group sorts its suffixes,
which puts every node's leaves next to each other; a node's count is the total
of its leaves.

A phrase is never more frequent than its rarest word or pair of neighbours, so
suffixes end before the first that is too rare.  Which words and pairs are frequent
is passed to the tasks as bit filters of bounded size: a rare one that slips
through costs time, but changes no count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentia.llm.storage import stored

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
#: A candidate goes if a longer one around it is at least this percentage as frequent.
ABSORBED_PCT = 80
SCORE_SCALE = 2_000_000
UNKNOWN = "und"
#: Suffixes, and pairs of words, that a group should hold at most.
GROUP_SUFFIXES, GROUP_PAIRS = 500_000, 2_000_000
#: Text that a task takes apart at once.
SLICE_BYTES = 2 << 20
#: Bits of a filter at most: 16 MB.
MOST_BITS = 1 << 27

BREAKS = re.compile(rb"[.,;:!?\n-\r]")
#: Breaks separate pieces and are no part of words.
BREAK = b"."
LOWER = bytes(range(256)).lower()


def words_and_breaks(texts: list[str]) -> pa.DictionaryArray:
    """All words of the texts in order, with a break between pieces and after each text."""
    joined = "\n".join([*texts, ""]).encode().translate(LOWER)
    return pa.array(BREAKS.sub(b" . ", joined).split(), pa.binary()).dictionary_encode()


def portions(text: str) -> Iterator[str]:
    """A very long text in parts that end where a piece does."""
    start = 0
    while len(text) - start > SLICE_BYTES:
        end = max(text.rfind(mark, start, start + SLICE_BYTES) for mark in ".,;:!?\n\r") + 1
        if not end:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.DictionaryArray]]:
    """Words of a bounded amount of text at a time, each with its language."""
    for batch in batches:
        rows = pa.table({"lang": batch["lang"], "text": batch["text"]}).sort_by("lang")
        held, size, of = [], 0, None
        for lang, text in zip(rows["lang"], rows["text"]):
            lang = lang.as_py()
            for portion in portions(text.as_py()):
                if held and (lang != of or size > SLICE_BYTES):
                    yield of, words_and_breaks(held)
                    held, size = [], 0
                held.append(portion)
                size, of = size + len(portion), lang
        if held:
            yield of, words_and_breaks(held)


def hashes(lang: str, words: pa.Array) -> np.ndarray:
    """A number for each word of a language, the same in every task."""
    seed = xxhash.xxh64_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words.to_pylist()), np.uint64, len(words))


class BitFilter:
    """Numbers as bits of a table: may hold some that weren't put in, but misses none."""

    def __init__(self, numbers: DataFrame):
        """``numbers`` has the column number, whose low bits are evenly spread."""
        bits = min(MOST_BITS, 1 << max(10, (numbers.count() * 16).bit_length()))
        place = F.col("number").bitwiseAND(F.lit(bits - 1))
        bit = F.expr("shiftleft(1, cast(place & 7 as int))")
        found = numbers.select(place.alias("place")).groupBy(F.shiftright("place", 3).alias("byte")).agg(F.bit_or(bit).alias("set"))
        found = found.toArrow()  # one row for each byte of the filter at most
        self.table = np.zeros(bits >> 3, np.uint8)
        self.table[found["byte"].to_numpy()] = found["set"].to_numpy()

    def has(self, numbers: np.ndarray) -> np.ndarray:
        place = numbers & np.uint64((len(self.table) << 3) - 1)
        return (self.table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def numbered(words: DataFrame) -> DataFrame:
    """The numbers of words, given with lang and word."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                own = batch["word"].filter(pc.equal(batch["lang"], lang))
                yield pa.RecordBatch.from_pydict({"number": hashes(lang, own).view(np.int64)})

    return words.select("lang", "word").mapInArrow(number, "number long")


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) of ``docs`` with lang and text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in slices(batches):
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_pydict({"lang": pa.repeat(lang, len(n)), "word": words.dictionary, "n": pa.array(n, pa.int64())})

    counts = docs.mapInArrow(counted, "lang string, word binary, n long").filter(F.col("word") != F.lit(BREAK))
    return counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def mix(numbers: np.ndarray) -> np.ndarray:
    numbers = numbers * np.uint64(0x9E3779B97F4A7C15)
    return numbers ^ numbers >> np.uint64(29)


class Neighbours:
    """The words of a slice, and which of them have a next word so that both are frequent."""

    def __init__(self, lang: str, words: pa.DictionaryArray, frequent: BitFilter, groups: int):
        self.words, self.numbers = words.dictionary, hashes(lang, words.dictionary)
        breaks = pc.equal(words.dictionary, BREAK).to_numpy(zero_copy_only=False)
        self.codes = words.indices.to_numpy()
        usable = (frequent.has(self.numbers) & ~breaks)[self.codes]
        self.starts = np.flatnonzero(usable[:-1] & usable[1:])
        pair = mix(mix(self.numbers)[self.codes[self.starts]] ^ self.numbers[self.codes[self.starts + 1]])
        #: A group of pairs in the high half, a pair in the low half.
        self.pairs = pair % np.uint64(groups << 32)


def frequent_pairs(docs: DataFrame, frequent: BitFilter, groups: int, min_count: int) -> DataFrame:
    """(number, n) of neighbouring words; pairs that share a number are counted together."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in slices(batches):
            pairs, n = np.unique(Neighbours(lang, text, frequent, groups).pairs, return_counts=True)
            found, starts = np.unique(pairs >> np.uint64(32), return_index=True)
            ends = [*starts[1:], len(pairs)]
            low, n = pairs.astype(np.uint32), n.astype(np.uint32)
            blocks = [[column[a:b].tobytes() for a, b in zip(starts, ends)] for column in (low, n)]
            yield pa.RecordBatch.from_pydict({"group": found.astype(np.int32), "pairs": pa.array(blocks[0], pa.binary()), "n": pa.array(blocks[1], pa.binary())})

    def summed(table: pa.Table) -> pa.Table:
        pairs, n = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint32) for c in ("pairs", "n"))
        order = np.argsort(pairs)
        pairs, n = pairs[order], n[order].astype(np.int64)
        first = np.flatnonzero(np.diff(pairs, prepend=pairs[:1] + 1))
        total = np.add.reduceat(n, first)
        often = total >= min_count
        return pa.table({"number": (table["group"][0].as_py() << 32) + pairs[first[often]].astype(np.int64), "n": total[often]})

    return docs.mapInArrow(counted, "group int, pairs binary, n binary").groupBy("group").applyInArrow(summed, "number long, n long")


def suffixes(near: Neighbours, often: BitFilter, heavy: BitFilter, groups: int) -> pa.Table:
    """The different suffixes of two words and more that start in a slice, with their group and number.

    ``shared`` is the number of leading words that only form heavy pairs: subtrees of
    such prefixes lie in several groups.
    """
    pairs = np.zeros(len(near.codes) + LONGEST, np.uint64)
    pairs[near.starts] = near.pairs
    goes_on, weighty = np.zeros((2, len(pairs)), bool)
    goes_on[near.starts], weighty[near.starts] = often.has(near.pairs), heavy.has(near.pairs)
    starts = np.flatnonzero(goes_on)
    codes = np.concatenate([near.codes, np.zeros(LONGEST, np.int32)])
    # The group depends on the words up to the first pair that isn't heavy.
    group, alike, inside = mix(pairs[starts]), weighty[starts], np.ones(len(starts), bool)
    shared, parts = alike * np.int8(2), [near.words.take(pa.array(codes[starts + i])) for i in range(2)]
    for place in range(1, LONGEST - 1):
        at = starts + place
        inside &= goes_on[at]
        parts.append(near.words.take(pa.array(codes[at + 1], mask=~inside)))
        group = np.where(alike & inside, mix(group ^ pairs[at]), group)
        alike &= inside & weighty[at]
        shared += alike
    suffix = pc.binary_join_element_wise(*parts, b" ", null_handling="skip")
    table = pa.table({"group": (group % np.uint64(groups)).astype(np.int32), "shared": shared, "suffix": suffix})
    return table.group_by(["group", "shared", "suffix"]).aggregate([([], "count_all")])


def subtree(table: pa.Table, min_count: int) -> pa.Table:
    """Phrases of two words and more in a group's suffixes with their counts.

    Those that other groups may hold too come with whatever count they have here.
    """
    words = pc.split_pattern(table["suffix"], b" ").combine_chunks()
    lengths, codes = words.value_lengths().to_numpy(), words.flatten().dictionary_encode()
    grid = np.full((len(lengths), LONGEST), -1, np.int32)
    grid[np.arange(LONGEST) < lengths[:, None]] = codes.indices.to_numpy()
    langs = table["lang"].combine_chunks().dictionary_encode()
    lang = langs.indices.to_numpy()
    order = np.lexsort([*grid.T[::-1], lang])
    grid, lang, shared, n = grid[order], lang[order], table["shared"].to_numpy()[order], table["n"].to_numpy()[order]
    new = np.concatenate([[True], lang[1:] != lang[:-1]])
    nodes = []
    for depth in range(1, LONGEST + 1):
        new[1:] |= grid[1:, depth - 1] != grid[:-1, depth - 1]
        if depth == 1:
            continue
        first = np.flatnonzero(new)
        total = np.add.reduceat(n, first)
        partial = (shared[first] >= depth) & (depth < LONGEST)
        kept = (grid[first, depth - 1] >= 0) & (partial | (total >= min_count))
        parts = [codes.dictionary.take(pa.array(grid[first[kept], i])) for i in range(depth)]
        phrase = pc.binary_join_element_wise(*parts, b" ")
        nodes.append(pa.table({"lang": langs.dictionary.take(pa.array(lang[first[kept]])), "phrase": phrase, "n": total[kept]}))
    return pa.concat_tables(nodes)


def count_phrases(docs: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of one to four words that occur often enough."""
    frequent = words.filter(F.col("n") >= min_count)
    total = frequent.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = BitFilter(numbered(frequent))
    pair_groups = math.ceil(total / GROUP_PAIRS) or 1
    pairs = stored(frequent_pairs(docs, known, pair_groups, min_count), "frequent-pairs")
    often, heavy = BitFilter(pairs), BitFilter(pairs.filter(F.col("n") > GROUP_SUFFIXES // 8))
    groups = math.ceil(pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0] / GROUP_SUFFIXES) or 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in slices(batches):
            found = suffixes(Neighbours(lang, text, known, pair_groups), often, heavy, groups)
            found = found.append_column("lang", pa.repeat(lang, found.num_rows)).rename_columns({"count_all": "n"})
            yield from found.select(["group", "shared", "suffix", "n", "lang"]).to_batches(max_chunksize=10_000)

    dealt = docs.mapInArrow(cut, "group int, shared byte, suffix binary, n long, lang string")
    nodes = dealt.groupBy("group").applyInArrow(lambda table: subtree(table, min_count), "lang string, phrase binary, n long")
    phrases = nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    return phrases.unionByName(frequent.select("lang", F.col("word").alias("phrase"), "n"))


def part(first: int | Column, length: int | Column) -> Column:
    """Neighbouring words of a phrase; the first has number 1."""
    return F.array_join(F.slice("words", first, length), " ")


def mine_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The phrases of two to four words of each language that hold together best.

    Needs ``text`` and ``lang`` (null: empty, and ``und``); other columns are
    ignored, and rows that are repeated count each time.  A-Z are lower-cased.
    Phrases don't cross ``.,;:!?`` or line ends.  A phrase that occurs ``a`` times,
    cut in two parts that occur l and r times, has the score 2000000 a / (l + r),
    rounded down; the cut with the lowest score counts, then the one after
    fewest words.  Phrases rarer than ``min_count`` are left out, as are
    those that lie inside a longer one at least 80 % as frequent.  Returns lang,
    rank, phrase, a, l, r, n (all words of the language) and score.  An empty table
    gives an empty result.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(count_words(docs), "word-counts")
    counted = stored(count_phrases(docs, words, min_count).withColumn("phrase", F.col("phrase").cast("string")), "phrase-counts")
    phrases = counted.withColumn("words", F.split("phrase", " ")).withColumn("length", F.size("words")).filter("length > 1")

    # Every part of a frequent phrase is as frequent, so both joins find it.
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, length - 1)")))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", part(1, F.col("cut")).alias("first"), part(F.col("cut") + 1, F.col("length") - F.col("cut")).alias("rest"))
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(name), F.col("n").alias(count)), ["lang", name])
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_SCALE}) div (l + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)

    inner = [F.struct(part(start, length).alias("phrase"), (F.col("length") > length).alias("shorter")) for length in range(2, LONGEST) for start in range(1, LONGEST - length + 2)]
    within = phrases.filter("length > 2").select("lang", "n", "length", F.explode(F.array(*inner)).alias("inner"))
    around = within.filter("inner.shorter").groupBy("lang", "inner.phrase").agg(F.max("n").alias("around"))
    whole = scored.join(around, ["lang", "phrase"], "left").filter(F.expr(f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {ABSORBED_PCT}"))

    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = whole.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "weakest.l", "weakest.r", F.col("total").alias("n"), "weakest.score")
