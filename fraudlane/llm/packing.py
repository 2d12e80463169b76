"""Packing tokenised documents into fixed-length training sequences, with certified bin counts.

Documents are dealt to groups, and each group is packed by best-fit decreasing. Dual feasible
functions bound from below how many sequences any packing of the group needs. Groups above their
bound, and the emptiest sequence of every other group, give their documents to a common pool, which
is dealt anew and packed again as long as that saves sequences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlane.llm.common import share
from fraudlane.sources.sinks import stored

CAPACITY = 4096
END_ID = 1
#: Pieces packed in one task.
GROUP_ROWS = 50_000
#: Tokenised words a task remembers.
REMEMBERED = 1 << 19
_SIDE_BY_SIDE = re.compile(r"[^\w\s][^\w\s]")
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that never joins characters across white space.

    Most words recur, so each is tokenised once and remembered. The tokenizer lower-cases letters and
    splits them from marks; where a text has no marks side by side, both can be done before the lookup,
    which leaves fewer words to learn.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    @staticmethod
    def split(text: str) -> list[str]:
        if "'" in text or "_" in text or "Σ" in text or _SIDE_BY_SIDE.search(text):  # a capital sigma's lower case depends on its place
            return text.split()
        return text.lower().replace(",", " ,").replace(".", " .").split()

    def _learn(self, words: set[str]) -> None:
        """Letters with or without marks behind them are encoded many words at a time and cut at word ends."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        plain, ends, others = [], [], []
        for word in words:
            letters = word.rstrip(_MARKS)
            if letters.isalpha():
                plain.append(word)
                ends.append(1 if len(letters) == len(word) else 2)
            else:
                others.append(word)
        lines = [" ".join(plain[at : at + 200]) for at in range(0, len(plain), 200)]
        ids = np.array([i for line in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False) for i in line.ids], "<u4")
        stops = 4 * (np.flatnonzero(self.ends_word[ids]) + 1)[np.cumsum(ends, dtype=np.int64) - 1]
        raw, at = ids.tobytes(), 0
        for word, stop in zip(plain, stops.tolist(), strict=True):
            self.known[word], at = raw[at:stop], stop
        for word, coded in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = np.array(coded.ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterable[bytes]:
        """Ids of every text as little-endian unsigned 32-bit numbers."""
        for at in range(0, len(texts), 256):
            split = [self.split(t) for t in texts[at : at + 256]]
            coded = [list(map(self.known.get, words)) for words in split]
            new = [(own, [k for k, ids in enumerate(own) if ids is None], words) for own, words in zip(coded, split, strict=True) if None in own]
            if new:
                self._learn({words[k] for _, places, words in new for k in places})
                for own, places, words in new:
                    for k in places:
                        own[k] = self.known[words[k]]
            yield from map(b"".join, coded)


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, with the words that its earlier tasks met."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, an end token included.

    ``tokenizer_json`` is the tokenizer's definition; the driver reads it, so executors need no file.
    Columns: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``. A null text counts as empty.
    """
    definition = share(docs.sparkSession, tokenizer_json)

    def scan(batches):
        tokenizer = worker_tokenizer(definition.value)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[id_col, "piece", "start", "length", "ids_crc32"])

    return docs.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every length: longest first, each into the fullest bin that still has room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # bit r of rooms: some bin has room for exactly r more
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            own, room, opened = opened, capacity, opened + 1
        bins[i], offsets[i] = own, capacity - room
        if room > size:
            by_room[room - size].append(own)
            rooms |= 1 << (room - size)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Fewest bins that any packing needs, as far as two families of dual feasible functions show.

    A function is dual feasible if lengths that fit one bin never sum to over 1 under it, so its sum
    over all lengths bounds the number of bins.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    best = -(-int(sizes @ counts) // capacity)
    for small in np.unique(np.minimum(sizes, capacity - sizes + 1)):
        if 0 < small <= capacity // 2:  # ignore what is shorter, round up what leaves less room than that
            value = np.where(sizes > capacity - small, capacity, np.where(sizes >= small, sizes, 0))
            best = max(best, -(-int(value @ counts) // capacity))
    for k in range(1, 21):  # round to multiples of 1/k, but keep exact multiples of 1/(k+1)
        whole, rest = np.divmod(sizes * (k + 1), capacity)
        value = np.where(rest == 0, sizes * k, whole * capacity)
        best = max(best, -(-int(value @ counts) // (k * capacity)))
    return best


def _pack(pieces: DataFrame, columns: list[str], groups: int, turn: int, capacity: int) -> DataFrame:
    kinds = dict(pieces.dtypes)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, lengths)
        gap = len(filled) > lower_bound(lengths, capacity)
        number = (turn << 44) + (int(rows["packing_group"].iloc[0]) << 20) + bins
        release = np.where(filled < capacity, gap, False)
        release[filled.argmin()] |= filled.min() < capacity
        return rows[columns].assign(sequence_id=number, offset=offsets, released=release[bins])

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in columns), "sequence_id bigint, offset bigint, released boolean"])
    group = F.pmod(F.xxhash64(*columns, F.lit(turn)), F.lit(groups))
    return stored(pieces.withColumn("packing_group", group).groupBy("packing_group").applyInPandas(pack, schema), "packed")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and the gapless ``offset`` of each in its sequence.

    Documents are exchanged between sequences until a round saves none.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "released", "packing_group")]
    packed = _pack(pieces, columns, 1 + pieces.count() // group_rows, 0, capacity)
    done = []
    for turn in count(1):
        pool = packed.where("released")
        rows, before = pool.agg(F.count("*"), F.count_if(F.col("offset") == 0)).first()
        if before < 2:
            break
        again = _pack(pool, columns, 1 + rows // group_rows, turn, capacity)
        if again.where("offset = 0").count() >= before:
            break
        done.append(packed.where("NOT released"))
        packed = again
    for part in done:
        packed = packed.unionByName(part)
    return packed.drop("released")


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and place in it.

    Only documents of over ``capacity`` tokens are cut. A null text counts as empty and gives one
    piece that holds the end token.
    """
    return pack_pieces(stored(token_pieces(docs, tokenizer_json, id_col, text_col, capacity), "pieces"), capacity)
