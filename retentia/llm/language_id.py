"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of a text's UTF-8
bytes; each filter's largest response in a window feeds a softmax over the
languages.  A filter is a table of one weight per byte value and offset, so a
response is a sum of table rows.  The network is trained with numpy on windows
drawn from labelled documents and then applied to every window of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4)
FILTERS = 16
WINDOW_BYTES = 256
SAMPLE_WINDOWS = 8192
#: The sample grows so that each language can have so many.
LEAST_WINDOWS = 32
#: Windows, texts, and texts times languages that are scored at once, at most.
WINDOWS_AT_ONCE, TEXTS_AT_ONCE, SCORES_AT_ONCE = 128, 1024, 1 << 21
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """tables[j]: responses of the filters wider than j to the byte at offset j."""

    languages: list[str]
    tables: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray


def respond(net: ByteNetwork, windows: np.ndarray) -> np.ndarray:
    """Filter responses, positions x windows x filters, of windows laid out as bytes x windows."""
    steps = len(windows) - len(net.tables) + 1
    total = net.tables[0][windows[:steps]]
    for j, table in enumerate(net.tables[1:], 1):
        total[:, :, -table.shape[1] :] += table[windows[j : j + steps]]
    return total


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def cut_windows(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bytes x windows; bytes past a window's end are zero."""
    at = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(at < ends, values[np.minimum(at, len(values) - 1)], 0).astype(np.uint8)


def train_network(texts: list[bytes], languages: list[str], epochs: int = 6, seed: int = 7) -> ByteNetwork:
    """Fit the network to one window from the start of each text (Adam, cross-entropy)."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    places = {name: i for i, name in enumerate(names)}
    target = np.array([places[x] for x in languages])
    lengths = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    windows = cut_windows(np.frombuffer(b"".join(texts) + b"\0", np.uint8), starts, starts + lengths)
    kinds = [sum(w > j for w in WIDTHS) * FILTERS for j in range(max(WIDTHS))]
    tables = [rng.normal(0, 0.3, (256, k)).astype(np.float32) for k in kinds]
    net = ByteNetwork(names, tables, rng.normal(0, 0.1, (kinds[0], len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    weights = [*net.tables, net.output, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(target))
        for part in np.array_split(order, max(1, len(order) // 128)):
            step += 1
            given = windows[:, part]
            responses = respond(net, given)
            best = responses.argmax(0)
            pooled = np.maximum(np.take_along_axis(responses, best[None], 0)[0], 0)
            error = softmax(pooled @ net.output + net.bias)
            error[np.arange(len(part)), target[part]] -= 1
            error /= len(part)
            back = (error @ net.output.T) * (pooled > 0)
            slopes = []
            for j, table in enumerate(net.tables):
                k = table.shape[1]
                byte = given[best[:, -k:] + j, np.arange(len(part))[:, None]].astype(np.int64)
                cells = byte * k + np.arange(k)
                slopes.append(np.bincount(cells.ravel(), back[:, -k:].ravel(), 256 * k).reshape(256, k))
            slopes += [pooled.T @ error, error.sum(0)]
            for weight, slope, (mean, square) in zip(weights, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def predict(net: ByteNetwork, values: np.ndarray, offsets: np.ndarray, at_once: int = WINDOWS_AT_ONCE) -> np.ndarray:
    """Texts x languages: mean probability over a text's windows, weighted by their bytes.

    ``values`` holds all texts' bytes and text i lies from offsets[i] to
    offsets[i + 1].  Texts without bytes get zeros.
    """
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[owner] + WINDOW_BYTES * (np.arange(len(owner)) - first)
    ends = offsets[owner + 1]
    sums = np.zeros((len(lengths), len(net.languages)))
    for i in range(0, len(owner), at_once):
        part = slice(i, i + at_once)
        pooled = np.maximum(respond(net, cut_windows(values, starts[part], ends[part])).max(0), 0)
        shares = np.minimum(ends[part] - starts[part], WINDOW_BYTES)[:, None]
        np.add.at(sums, owner[part], softmax(pooled @ net.output + net.bias) * shares)
    return sums / np.maximum(lengths, 1)[:, None]


def draw_windows(labelled: DataFrame, sample_windows: int = SAMPLE_WINDOWS) -> tuple[list[bytes], list[str]]:
    """About ``sample_windows`` windows, as many for each language where there are enough.

    Each comes from a place in its text that depends on doc_id alone.  With
    many languages there are more, ``LEAST_WINDOWS`` for each.
    """
    counts = labelled.groupBy("lang").count().collect()
    if not counts:
        return [], []
    each = max(LEAST_WINDOWS, -(-sample_windows // len(counts)))
    shares = labelled.sparkSession.createDataFrame([(r["lang"], each / r["count"]) for r in counts], "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    place = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - WINDOW_BYTES, F.lit(1))).cast("int") + 1
    rows = labelled.join(F.broadcast(shares), "lang").filter(draw < F.col("share")).select(F.substring("text", place, F.lit(WINDOW_BYTES)).alias("text"), "lang")
    rows = rows.limit(2 * each * len(counts)).collect()
    return [r["text"].encode()[:WINDOW_BYTES] for r in rows], [r["lang"] for r in rows]


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, learn_from: Column, sample_windows: int = SAMPLE_WINDOWS) -> DataFrame:
    """``docs`` with lang_pred and score for every whole text.

    Needs ``doc_id``, ``text`` and ``lang``; only ``text`` decides a
    prediction.  The network learns from rows where ``learn_from`` holds and
    text and lang are given.  lang_pred is one of the learned labels, or
    ``und`` with score 0 if the text is null or has no letter, or if there was
    nothing to learn from.  score is the mean probability of the label over
    the text's windows.  An empty table gives an empty result.
    """
    labelled = docs.filter(learn_from & F.col("lang").isNotNull() & has_letter("text")).select("doc_id", "text", "lang")
    texts, languages = draw_windows(labelled, sample_windows)
    if not texts:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(train_network(texts, languages))

    @F.arrow_udf("struct<label string, score double>")
    def guess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net = shared.value
        names = pa.array(net.languages, pa.string())
        at_once = max(1, min(TEXTS_AT_ONCE, SCORES_AT_ONCE // len(names)))

        def label(texts: pa.Array) -> pa.Array:
            column = texts.cast(pa.large_binary())
            lengths = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in column], np.int64)
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            joined = b"".join(x.as_buffer() for x in column if x.is_valid) + b"\0"
            found = predict(net, np.frombuffer(joined, np.uint8), offsets)
            best = found.argmax(1)
            scores = np.clip(found[np.arange(len(best)), best], 0, 1)
            return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(scores)], ["label", "score"])

        for batch in batches:
            yield pa.concat_arrays([label(batch[i : i + at_once]) for i in range(0, max(1, len(batch)), at_once)])

    # Not deterministic to the planner, which otherwise runs it again for a filter on its result.
    guessed = docs.withColumn("lang_pred", guess.asNondeterministic()("text"))
    return guessed.withColumns({
        "score": F.when(has_letter("text"), F.col("lang_pred.score")).otherwise(F.lit(0.0)),
        "lang_pred": F.when(has_letter("text"), F.col("lang_pred.label")).otherwise(F.lit(UNDETERMINED)),
    })
