"""Pack tokenized documents into training sequences using best-fit decreasing.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024): only documents longer
than a sequence are split, and a segment tree over the remaining capacities finds the best-fitting
open sequence. Chunks of equal length are interchangeable, so the whole corpus is packed at once
from a histogram of chunk lengths, treating each run of equally filled sequences as a unit. The
result is identical to packing chunks one at a time, and the plan has at most `3 * capacity**1.5`
rows regardless of corpus size. Each chunk is then placed by its rank among chunks of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from retailflow.llm.encoding import TOKEN_ID_DTYPE, Encoder
from retailflow.llm.frames import unpacked, with_rank
from retailflow.operators.tasks import map_batches, map_rows
from retailflow.sources.scratch import materialize

_PLAN_COLUMNS = ("length", "first_rank", "end_rank", "first_sequence", "each", "filled")


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split into chunks of up to `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32). All but the last
    chunk of a document are full. Null or empty text yields only the EOS token. Every row is
    processed, including duplicates and rows with a null id; other columns are ignored.
    `word_by_word` caches token ids per word. This is many times faster, and exact for tokenizers
    that drop whitespace and never merge across it.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    eos_bytes = np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()
    chunk_bytes = capacity * TOKEN_ID_DTYPE.itemsize

    def tokenize_batches(batches):
        # Broadcast values are cached per Python worker, so all its tasks reuse one encoder.
        encoder = tokenizer_bc.value.setdefault(
            "encoder", Encoder(tokenizer_bc.value["definition"])
        )
        encode = encoder.by_words if word_by_word else encoder.whole
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"])):
                ids += eos_bytes
                for index, start in enumerate(range(0, len(ids), chunk_bytes)):
                    chunk = ids[start : start + chunk_bytes]
                    yield doc_id, index, index * capacity, len(
                        chunk
                    ) // TOKEN_ID_DTYPE.itemsize, chunk

    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have `doc_id`, `piece` and `length`.

    Both are contiguous from 0 and overwrite existing columns of the same name. Duplicate rows are
    placed separately, and empty input gives empty output. Raises ValueError if any length is null
    or outside 1 to `capacity`.
    """
    keyed = materialize(
        chunks.select(
            struct("*").alias("row"),
            col("length").cast("long"),
            struct("doc_id", "piece").alias("identity"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(keyed.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    plan_rows = np.array(list(plan_best_fit(counts, capacity)), np.int64).reshape(
        -1, len(_PLAN_COLUMNS)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(_PLAN_COLUMNS, plan_rows.T)))
    )
    ranked = with_rank(keyed, "length", "identity", "rank")
    in_range = "rank >= first_rank AND rank < end_rank"
    assigned = ranked.join(broadcast(plan), "length").filter(in_range)
    position_cols = {
        "sequence_id": expr("first_sequence + (rank - first_rank) DIV each"),
        "offset": expr("filled + (rank - first_rank) % each * length"),
    }
    return unpacked(assigned, position_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training rows: `sequence_id`, `input_ids` and `lengths`."""

    def concatenate(rows):
        for sequence_id, chunks in rows:
            ids = np.frombuffer(b"".join(chunks), TOKEN_ID_DTYPE).astype(np.int32)
            yield sequence_id, ids, [
                len(chunk) // TOKEN_ID_DTYPE.itemsize for chunk in chunks
            ]

    ordered_chunks = sort_array(collect_list(struct("offset", "ids")))["ids"]
    sequences = packed.groupBy("sequence_id").agg(ordered_chunks.alias("parts"))
    schema = "sequence_id long, input_ids array<int>, lengths array<int>"
    return map_rows(sequences, concatenate, schema)


def plan_best_fit(length_counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield packing plan rows (see `_PLAN_COLUMNS`) given the number of chunks of each length.

    A row assigns a range of ranks of one length to consecutive sequences. Those sequences already
    hold `filled` tokens and receive `each` chunks apiece.
    """
    sequences = _OpenSequences(capacity)
    sequences.add(capacity, range(sum(length_counts.values())))
    for length, count in sorted(length_counts.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, run = sequences.take_tightest(length)
            per_sequence = min(free_space // length, count - rank)
            num_used = min(len(run), (count - rank) // per_sequence)
            yield length, rank, rank + num_used * per_sequence, run.start, per_sequence, capacity - free_space
            sequences.add(free_space, run[num_used:])
            sequences.add(free_space - per_sequence * length, run[:num_used])
            rank += num_used * per_sequence


class _OpenSequences:
    """Runs of sequence ids grouped by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 2 ** capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, run: range) -> None:
        if free_space and run:
            self._runs[free_space].append(run)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range]:
        """Pop the best-fitting run for `length` and return its free space and sequence ids."""
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        run = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, run

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )
