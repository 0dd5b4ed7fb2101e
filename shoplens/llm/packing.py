"""Packing of tokenized documents into training sequences of one length.

Documents become token ids with an end mark; longer ones are cut into pieces of
the sequence length, where only the first piece may be shorter. Full pieces fill
a sequence alone. The others are packed by a *grouping genetic algorithm*, whose
genes are whole sequences: a child takes well-filled sequences of one parent,
drops the other parent's sequences that share a piece with them, and places the
pieces that lost theirs by best fit, largest first.

Pieces are dealt by hash into pools of bounded size. Several islands evolve
packings of each pool as separate tasks; after each epoch every island sends
its best packing to the next one. The best packing of each pool is kept.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.batches import map_texts, read_table, stored

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits texts into words before it merges bytes.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: White space in such runs is encoded apart from the text around it: the pattern would look back over all of it.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")
SPECIAL = "<|endoftext|>"
END_MARK = 0
CAPACITY = 2048
POOL = 6000
ISLANDS = 2
EPOCHS = 2
POPULATION = 6
CHILDREN = 40


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text.

    The last character of a run of white space goes with the word behind it, if
    there is one, and the others are a word; so a long run can be encoded alone.
    """
    parts, done = [], 0
    for blank in LONG_BLANK.finditer(text):
        parts.append(text[done:blank.start()])
        done = blank.end() - (blank.end() < len(text) and not text.startswith(SPECIAL, blank.end()))
        parts.append(text[blank.start():done])
    return np.concatenate([encoding(path).encode_to_numpy(p, allowed_special="all") for p in [*parts, text[done:]]])


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    ``path`` names a rank file that every executor can read. A null text counts
    as empty and is one piece that holds the end mark alone.
    """
    def columns(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32")}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.append(token_ids(text or "", path), END_MARK).astype("<u4")
            first = (len(ids) - 1) % capacity + 1
            for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                start = max(0, end - capacity) if piece else 0
                for name, value in zip(out, (doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()))):
                    out[name].append(value)
        return out

    return map_texts(docs.select("doc_id", "text"), columns,
                     "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(sizes: np.ndarray, places: np.ndarray, waiting: np.ndarray, capacity: int) -> np.ndarray:
    """Place the waiting items, largest first, each where the least room that holds it is left.

    ``places`` gives each item's bin; those of waiting items are replaced. Bins
    are numbered anew from 0.
    """
    places = places.copy()
    settled = np.ones(len(sizes), dtype=bool)
    settled[waiting] = False
    places[settled] = np.unique(places[settled], return_inverse=True)[1]
    free = (capacity - np.bincount(places[settled], sizes[settled]).astype(np.int64)).tolist()
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for number, room in enumerate(free):
        by_room[room].append(number)
    rooms = sum(1 << room for room, numbers in enumerate(by_room) if numbers)  # bit r: a bin has room r
    order = waiting[np.argsort(-sizes[waiting], kind="stable")]
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, len(free)
            free.append(capacity)
        by_room[room - size].append(number)
        rooms |= 1 << (room - size)
        places[item] = number
    return places


def fitness(sizes: np.ndarray, places: np.ndarray) -> tuple[int, float]:
    """Smaller is better: the number of bins, then how evenly they are filled."""
    fills = np.bincount(places, sizes)
    return len(fills), -float((fills ** 2).sum())


def child_of(sizes: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int,
             draw: np.random.Generator) -> np.ndarray:
    """Inject well-filled bins of ``giver`` into ``taker`` and best-fit what they displace.

    The taker's emptiest bins are given up too, so that their items can fill gaps.
    """
    fills = np.bincount(giver, sizes)
    best = np.argsort(-fills, kind="stable")[:len(fills) // 2 + 1]
    injected = np.isin(giver, draw.choice(best, size=len(best) // 2 + 1, replace=False))
    own = np.bincount(taker, sizes)
    dropped = np.zeros(len(own), dtype=bool)
    dropped[taker[injected]] = True
    dropped[np.argsort(own, kind="stable")[:len(own) // 50 + 1]] = True
    places = np.where(injected, len(own) + giver, taker)
    return best_fit(sizes, places, np.flatnonzero(dropped[taker] & ~injected), capacity)


def evolve(sizes: np.ndarray, known: list[np.ndarray], capacity: int, seed: int) -> np.ndarray:
    """The best packing after some generations, never worse than the ``known`` ones."""
    draw = np.random.default_rng(seed)
    everything, nowhere = np.arange(len(sizes)), np.zeros(len(sizes), dtype=np.int64)
    packings = [*known]
    while len(packings) < POPULATION:
        # The first is best fit by falling size; in the others a part of the items comes late.
        late = draw.random(len(sizes)) < 0.2 * len(packings)
        first = best_fit(sizes[~late], nowhere[~late], everything[:np.count_nonzero(~late)], capacity)
        places = nowhere.copy()
        places[~late] = first
        packings.append(best_fit(sizes, places, np.flatnonzero(late), capacity))
    scored = sorted(((fitness(sizes, p), i, p) for i, p in enumerate(packings)), key=lambda s: s[:2])
    for birth in range(CHILDREN):
        giver, taker = draw.choice(len(scored), size=2, replace=False)
        child = child_of(sizes, scored[giver][2], scored[taker][2], capacity, draw)
        scored = sorted([*scored, (fitness(sizes, child), len(packings) + birth, child)], key=lambda s: s[:2])[:-1]
    return scored[0][2]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequence numbers have no order; offsets are gapless from 0 in each sequence.
    """
    pools = max(1, -(-pieces.where(F.col("length") < capacity).count() // POOL))
    pool = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(pools)).cast("int")
    in_pool = Window.partitionBy("pool", F.col("length") == capacity).orderBy("doc_id", "piece")
    items = stored(pieces.withColumn("pool", pool).withColumn("item", F.row_number().over(in_pool)), "packing_items")
    full = F.col("length") == capacity

    def island(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["guest", "item"], kind="stable")
        own = rows[~rows["guest"]]
        sizes = own["length"].to_numpy()
        known = [part["place"].to_numpy() for _, part in rows.groupby("guest") if part["place"].iloc[0] >= 0]
        places = evolve(sizes, known, capacity, seed=key[0] * ISLANDS + key[1] + len(known) * 7919)
        bins, fill = fitness(sizes, places)
        return own.assign(place=places, bins=bins, fill=fill)[["pool", "island", "item", "length", "place", "bins", "fill"]]

    packed = items.where(~full).select(
        "pool", F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"), "item", "length",
        F.lit(-1).cast("bigint").alias("place"), F.lit(False).alias("guest"))
    for _ in range(EPOCHS):
        best = stored(packed.groupBy("pool", "island").applyInPandas(
            island, "pool int, island int, item int, length bigint, place bigint, bins int, fill double"), "packing_epoch")
        stay = best.select("pool", "island", "item", "length", "place", F.lit(False).alias("guest"))
        packed = stay.union(stay.withColumns({"island": (F.col("island") + 1) % ISLANDS, "guest": F.lit(True)}))
    winners = best.groupBy("pool").agg(F.min(F.struct("bins", "fill", "island")).alias("won")).select("pool", "won.island")
    placed = best.join(winners, ["pool", "island"]).select("pool", "item", "place")
    number = F.shiftleft(F.col("pool").cast("bigint"), 32)
    together = items.where(~full).join(placed, ["pool", "item"]).withColumn("sequence_id", number + F.col("place"))
    alone = items.where(full).withColumn("sequence_id", -number - F.col("item"))
    before = Window.partitionBy("sequence_id").orderBy("doc_id", "piece", "item").rowsBetween(Window.unboundedPreceding, -1)
    joined = together.select(*pieces.columns, "item", "sequence_id").union(alone.select(*pieces.columns, "item", "sequence_id"))
    return joined.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("item")


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize documents and pack them: one row per piece with its sequence and offset."""
    return pack(stored(token_pieces(docs, path, capacity), "packing_pieces"), capacity)


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; see :func:`pack_documents`."""
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
