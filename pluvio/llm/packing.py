"""Packing tokenised documents into fixed-length training sequences, in order, with little padding.

Each task strings its documents together and chooses where to cut. A cut after
a document is free, one after a sentence costs a little, and one inside a
sentence costs more; padding costs its length. The cheapest set of cuts comes from dynamic programming over the
possible cuts, with a monotone queue as the sliding minimum.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pluvio.llm.text_arrays import text_slices

SLICE_BYTES = 8 << 20
SENTENCE_COST = 2.0
INSIDE_COST = 8.0
INSIDE_STEP = 32  # tokens between the possible cuts inside sentences
_ROW = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

# How a text is split before its parts are encoded: contractions, letters, numbers, other signs, white space.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# A token that the tokenizer takes whole wherever its text stands. It is in no rank file.
END_OF_TEXT = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """The byte-level tokenizer of a rank file, and which of its ids can end a sentence."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ends = np.zeros(max(*ranks.values(), *END_OF_TEXT.values()) + 1, bool)
    ends[[i for token, i in ranks.items() if token[-1:] in b".!?\n"]] = True
    ends[list(END_OF_TEXT.values())] = True
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT), ends


def encode(texts: list[str | None], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of the texts, each followed by id 0, end to end; and the offsets of the texts' ids."""
    tokenizer, _ = _tokenizer(path)
    ids, ends = array("I"), [0]
    for text in texts:
        ids.extend(tokenizer.encode(text or "", allowed_special="all"))
        ids.append(0)
        ends.append(len(ids))
    return np.frombuffer(ids, np.uint32), np.array(ends)


def choose_cuts(positions: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """The cheapest cuts that leave no stretch longer than ``length``.

    ``positions`` are the possible cuts in increasing order, the first 0 and
    the last the end, no two further apart than ``length``. A stretch from j
    to i costs its padding, length - (i - j), plus the cut's own cost. With
    best(j) + j in a queue whose values increase, the least one in reach is
    always in front, so each position enters and leaves once.
    """
    at, cost = positions.tolist(), costs.tolist()
    total, back = [0.0] * len(at), [0] * len(at)
    queue = deque([(0.0, 0)])  # (best + position, index)
    for i in range(1, len(at)):
        here = at[i]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        value, back[i] = queue[0]
        total[i] = best = value + length - here + cost[i]
        while queue and queue[-1][0] >= best + here:
            queue.pop()
        queue.append((best + here, i))
    cuts, i = [], len(at) - 1
    while i:
        cuts.append(at[i])
        i = back[i]
    return [0, *reversed(cuts)]


def _possible_cuts(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    cost = np.full(len(ids) + 1, np.inf)
    cost[::INSIDE_STEP] = INSIDE_COST
    cost[1:][sentence_end[ids]] = SENTENCE_COST
    cost[ends] = 0
    found = np.flatnonzero(np.isfinite(cost))
    return found, cost[found]


def _pack(path: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 33
        for batch in batches:
            for row, _, offsets in text_slices(batch.column(1), SLICE_BYTES):
                ids, ends = encode(batch.column(1).slice(row, len(offsets) - 1).to_pylist(), path)
                cuts = np.array(choose_cuts(*_possible_cuts(ids, ends, _tokenizer(path)[1]), length))
                begin = np.union1d(cuts[:-1], ends[:-1])
                stop = np.append(begin[1:], len(ids))
                text = np.searchsorted(ends, begin, "right") - 1
                place = np.searchsorted(cuts, begin, "right") - 1
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), stop.tolist(), strict=True)]
                columns = [begin - ends[text], stop - begin, np.array(crcs, np.int64), np.diff(ends)[text], sequence + place, begin - cuts[place]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + row)), *map(pa.array, columns)],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
                )
                sequence += len(cuts) - 1

    return run


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``docs`` needs doc_id and text; other columns are not read. A document is
    its token ids and then id 0, so a null or empty text still has one token.
    ``tokenizer`` is the path of a byte-level rank file (.tiktoken) that every
    executor can read. Pieces of a sequence lie end to end from offset 0, and
    every token of every document lies in exactly one piece. Order is kept
    within a task, nothing is shuffled, and memory holds a few megabytes of
    text at a time. Equal input partitions give equal sequences, so a task
    that runs again repeats its result.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(tokenizer, length), _ROW)
