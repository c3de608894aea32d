"""Packing token sequences by a configuration linear program.

Only the histogram of piece lengths matters, and it has at most ``capacity`` entries however
many pieces there are. The program's columns are configurations: multisets of lengths that
fit one sequence. Multiplicative weights set a price for each length, and a knapsack dynamic
program finds the configurations of greatest price. Their amounts are rounded down to whole
sequences; what is left over is packed best-fit, longest first, on the histogram as well.

The plan is a table of ranges: pieces ``low`` to ``high`` of one length go to certain
sequences at a certain offset. Spark numbers the pieces of every length and looks them up.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seawake.llm.tables import written
from seawake.llm.tokens import encoder, tokenizer_path

CAPACITY = 1024


def _knapsack(price: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best total price for every room up to capacity, and the length taken first (0: none)."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = price[1:room + 1] + best[room - 1::-1][:room]
        first = int(worth.argmax())
        if worth[first] > best[room - 1]:
            best[room], taken[room] = worth[first], first + 1
        else:
            best[room] = best[room - 1]
    return best, taken


def _configuration(length: int, taken: np.ndarray, capacity: int) -> tuple[int, ...]:
    """The best configuration that holds a given length."""
    held, room = [length], capacity - length
    while room > 0:
        if taken[room]:
            held.append(int(taken[room]))
        room -= int(taken[room]) or 1
    return tuple(sorted(held, reverse=True))


def solve_configurations(counts: dict[int, int], capacity: int, rounds: int = 120,
                         step: float = 0.05,
                         share: float = 0.9, fall: float = 0.1) -> dict[tuple[int, ...], float]:
    """Fractional amounts of configurations that cover the histogram without excess.

    A length's price starts in proportion to its tokens and falls exponentially with the
    share of its pieces that is covered. Each round raises every configuration whose price
    is near the best by the same share of what its scarcest length allows.
    """
    need, cover = np.zeros(capacity + 1), np.zeros(capacity + 1)
    for length, count in counts.items():
        need[length] = count
    lengths = np.flatnonzero(need)
    amounts: Counter = Counter()
    for _ in range(rounds):
        price = np.full(capacity + 1, -np.inf)
        price[lengths] = lengths * np.exp(-fall * cover[lengths] / need[lengths])
        best, taken = _knapsack(price, capacity)
        value = price[lengths] + best[capacity - lengths]
        chosen = {_configuration(int(n), taken, capacity) for n in lengths[value >= value.max() * (1 - step)]}
        for held in chosen:
            times = Counter(held)
            amount = min((need[n] - cover[n]) / k for n, k in times.items()) * share
            if amount > 0:
                amounts[held] += amount
                for n, k in times.items():
                    cover[n] += amount * k
    return dict(amounts)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Ranges (length, low, high, in each sequence, first sequence, offset), sorted by length and low."""
    left, rows, sequence = dict(counts), [], 0
    given: Counter = Counter()

    def use(held: tuple[int, ...], copies: int) -> None:
        nonlocal sequence
        offset = 0
        for length, times in sorted(Counter(held).items(), reverse=True):
            rows.append((length, given[length], given[length] + copies * times, times, sequence, offset))
            given[length] += copies * times
            left[length] -= copies * times
            offset += length * times
        sequence += copies

    for held, amount in sorted(solve_configurations(counts, capacity).items(), key=lambda x: (-x[1], x[0])):
        copies = min([int(amount), *(left[n] // k for n, k in Counter(held).items())])
        # Rounding keeps only configurations that waste next to nothing.
        if copies and sum(held) >= capacity - capacity // 256:
            use(held, copies)
    while lengths := sorted(n for n, count in left.items() if count):
        # Best fit on the histogram: the longest piece, then always the longest that still fits.
        held, room, spare = [], capacity, dict(left)
        while (at := bisect.bisect_right(lengths, room)) and room:
            length = next((n for n in reversed(lengths[:at]) if spare[n]), 0)
            if not length:
                break
            held.append(length)
            spare[length] -= 1
            room -= length
        use(tuple(held), min(left[n] // k for n, k in Counter(held).items()))
    return np.array(sorted(rows), np.int64).reshape(-1, 6)


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 2, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode documents and cut those over the capacity; the first piece may be shorter.

    Null and empty texts hold only the end id.
    """
    slim = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    kind = slim.schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                ids = tokens.encode([batch.column(1)[row].as_py()])[0] + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or min(total, capacity), total + 1, capacity)]
                rows += [(row, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for piece, (a, b) in enumerate(zip(edges, edges[1:]))]
            table = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                 *(pa.array(table[:, i]) for i in (2, 3, 4))],
                [id_col, "piece", "start", "length", "ids_crc32"])

    return slim.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def assign_sequences(pieces: DataFrame, key: list[str], capacity: int = CAPACITY, rows_per_block: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to the capacity.

    ``pieces`` is read several times and must give the same rows each time, as a written
    table does. Blocks of each length are numbered apart, so a common length is no hot group.
    """
    blocks = max(64, pieces.count() // rows_per_block)
    blocked = pieces.withColumn("block", F.pmod(F.xxhash64(*key), F.lit(blocks)))
    sizes = blocked.groupBy("length", "block").count()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie from 1 to {capacity}")
    plan = plan_sequences(counts, capacity)
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("length", "block").orderBy(*key)) - 1
    numbered = (blocked.withColumn("place", place).join(firsts, ["length", "block"])
                .withColumn("place", F.col("first") + F.col("place")).drop("first", "block"))
    columns = list(pieces.columns)
    schema = StructType(pieces.schema.fields).add("sequence_id", "long").add("offset", "long")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (plan[:, 0] << 44) + plan[:, 1]
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "place"))
            row = plan[np.searchsorted(keys, (length << 44) + nth, side="right") - 1]
            copy, slot = np.divmod(nth - row[:, 1], row[:, 3])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(row[:, 4] + copy),
                 pa.array(row[:, 5] + slot * length)],
                [*columns, "sequence_id", "offset"])

    return numbered.select(*columns, "place").mapInArrow(look_up, schema)


def pack_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens, one row per piece."""
    pieces = written(cut_pieces(docs, tokenizer_path(folder)), "pieces")
    return assign_sequences(pieces, ["doc_id", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
