"""Pack tokenized documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

Bin packing is global across the corpus. :mod:`~sentifold.llm.bin_plan` builds a plan from the histogram of piece
lengths; each piece is then ranked among pieces of the same length, and its rank determines its sequence and offset.
Token ids are written once and are not shuffled until the sequences are assembled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from sentifold.llm import arrays
from sentifold.llm.bin_plan import PlacementRun, plan_bins
from sentifold.llm.frames import rebalance_texts, materialize_table
from sentifold.llm.texts import iter_text_batches
from sentifold.llm.token_ids import CachedEncoder
from sentifold.operators.ordering import with_group_row_number, bucket_by_sort_order
from sentifold.runtime import create_local_dataframe

ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "doc_id long, text_hash long, piece int, start long, length long, ids binary"
)
_ENCODING_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class PackedCorpus:
    """Tokenized document pieces and their sequence assignments, with ``piece_key`` as the join key.

    ``pieces`` has (piece_key, doc_id, piece, start, length, ids), where ``start`` is the piece's token offset in
    its document and ``ids`` are little-endian uint32 token ids. ``places`` has (piece_key, sequence_id, offset).
    """

    pieces: DataFrame
    places: DataFrame

    def sequences(self) -> DataFrame:
        """Return unpadded sequences as (sequence_id, length, ids, doc_ids, offsets), with one offset per piece."""
        sorted_pieces = sort_array(
            collect_list(struct("offset", "doc_id", "ids"))
        ).alias("parts")
        by_sequence = self.pieces.join(self.places, "piece_key").groupBy("sequence_id")
        return by_sequence.agg(F.sum("length").alias("length"), sorted_pieces).select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )


def _tokenize_and_split(
    tokenizer: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its chunk cache.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = CachedEncoder(worker_state["definition"])
    for batch, texts in iter_text_batches(batches, _ENCODING_BATCH_BYTES):
        token_ids, offsets = worker_state["encoder"].encode(texts)
        ids = np.insert(token_ids.astype(ID_DTYPE), offsets[1:], end_id)
        n_tokens = np.diff(offsets) + 1
        piece_offsets = arrays.lengths_to_offsets(-(-n_tokens // capacity))
        doc_idx = arrays.offsets_to_segment_ids(piece_offsets)
        piece_idx = arrays.places(piece_offsets)
        ends = (n_tokens[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        lengths = np.minimum(ends, capacity)
        byte_offsets = (arrays.lengths_to_offsets(lengths) * ID_DTYPE.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "text_hash": batch["text_hash"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
            }
        )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int, *order_by: str
) -> DataFrame:
    """Map (piece_key, length) to (piece_key, sequence_id, offset). ``order_by`` breaks ties among equal lengths."""
    length_counts = dict(pieces.groupBy("length").count().collect())
    schema = ", ".join(f"{field} long" for field in PlacementRun._fields)
    runs = broadcast(
        create_local_dataframe(
            pieces.sparkSession, plan_bins(length_counts, capacity), schema
        )
    )

    keys = [*order_by, "piece_key"]
    ranked = with_group_row_number(
        bucket_by_sort_order(pieces.select("length", *keys), "length", *keys),
        ["length"],
        keys,
        "rank",
    )
    joined = ranked.join(runs, "length").withColumn(
        "nth", col("rank") - col("first_rank")
    )
    return joined.filter("nth >= 0 and nth < n_items").selectExpr(
        "piece_key",
        "first_bin + nth div per_bin as sequence_id",
        "first_offset + nth % per_bin * length as offset",
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> PackedCorpus:
    """Tokenize (doc_id, text), append ``end_id`` to each document, and pack into sequences of ``capacity`` tokens.

    A document is split only if it exceeds the capacity, and every piece except its first is full. A null or empty
    text yields only ``end_id``. Every row is packed, including duplicates (as in a multi-epoch mix) and rows with a
    null id. Ties are broken by id, so the result is independent of partitioning. Other columns are ignored.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast({"definition": definition})
    texts = rebalance_texts(docs.select("doc_id", "text")).selectExpr(
        "bigint(doc_id) as doc_id",
        "make_valid_utf8(text) as text",
        "xxhash64(text) as text_hash",
    )
    tokenized = texts.mapInArrow(
        partial(_tokenize_and_split, tokenizer, capacity, end_id), _PIECE_SCHEMA
    )
    # Materialize to keep the generated keys stable. They only break ties between otherwise identical pieces.
    pieces = materialize_table(
        tokenized.withColumn("piece_key", monotonically_increasing_id())
    )
    tokenizer.destroy()
    return PackedCorpus(
        pieces.drop("text_hash"),
        assign_pieces_to_sequences(pieces, capacity, "doc_id", "text_hash", "piece"),
    )
