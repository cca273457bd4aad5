"""Best-fit packing (Ding et al., 2024): pack whole documents into as few training sequences as possible.

Only documents longer than a sequence are split. The pieces are sorted by length and assigned to shards round-robin,
so all shards have the same length distribution and pack about as tightly as the whole corpus would. One task packs
each shard using bin completion. Only lengths are sent to the solver; the token ids are joined back afterwards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.tokens.bin_completion import MAX_DEAD_ENDS, pack_bins
from riskloom.llm.tokens.word_cache import ID_TYPE
from riskloom.sources.workspace import materialize

SHARD_PIECES = 8192
POOL_SHARDS = 4

_PIECE_SCHEMA = "struct<piece: int, start: long, length: long, ids: binary>"


def split_into_pieces(
    docs: DataFrame, ids: Column, *, capacity: int, end_id: int
) -> DataFrame:
    """Split documents into one row per piece, with ``doc_id``, ``piece``, ``start``, ``length`` and packed ``ids``.

    ``end_id`` is appended to each row's packed ``ids``, so a NULL or empty text produces a single-token piece.
    Documents longer than ``capacity`` are split into full-length pieces, except that the first may be shorter.
    Duplicate rows and rows with a NULL id are treated as ordinary documents.
    """

    def split_document(token_ids: Column) -> Column:
        n_tokens = (F.length(token_ids) / ID_TYPE.itemsize).cast("int")

        def build_piece(end: Column, index: Column) -> Column:
            start = F.greatest(end - capacity, F.lit(0))
            piece_ids = F.substring(
                token_ids,
                ID_TYPE.itemsize * start + 1,
                ID_TYPE.itemsize * (end - start),
            )
            return F.struct(index, start, end - start, piece_ids).cast(_PIECE_SCHEMA)

        return F.transform(
            F.sequence((n_tokens - 1) % capacity + 1, n_tokens, F.lit(capacity)),
            build_piece,
        )

    terminated_ids = F.concat(
        F.coalesce(ids, F.lit(b"")), F.lit(np.array([end_id], ID_TYPE).tobytes())
    )
    # Bind the ids to a lambda variable so they are copied once per row rather than once per piece.
    return docs.select(
        F.col("doc_id").cast("long"),
        F.inline(F.transform(F.array(terminated_ids), split_document)[0]),
    )


def assign_pieces_to_sequences(
    pieces: DataFrame,
    *,
    capacity: int,
    shard_pieces: int = SHARD_PIECES,
    max_dead_ends: int = MAX_DEAD_ENDS,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Sequences have no gaps and never exceed ``capacity``.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns are passed through. Ties in length are
    broken by id. ``max_dead_ends`` only limits the search for a tighter packing; every piece is always assigned.
    """
    indexed_df = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("row"), F.struct("*").alias("given")
        )
    )
    n_shards = max(math.ceil(indexed_df.count() / shard_pieces), 1)
    n_pools = math.ceil(n_shards / POOL_SHARDS)
    pool_shards = math.ceil(n_shards / n_pools)

    length_df = indexed_df.select(
        "row",
        "given.doc_id",
        "given.piece",
        F.col("given.length").cast("long").alias("length"),
    )
    pooled_df = length_df.withColumn(
        "pool", F.pmod(F.xxhash64(F.coalesce("doc_id", "row"), "piece"), F.lit(n_pools))
    )
    length_rank = F.row_number().over(
        Window.partitionBy("pool").orderBy("length", "doc_id", "piece", "row")
    )
    ranked_df = pooled_df.select("row", "length", "pool", length_rank.alias("turn"))
    shards = ranked_df.withColumn(
        "shard", F.col("pool") * pool_shards + F.col("turn") % pool_shards
    ).groupBy("shard")
    assignments_df = shards.applyInArrow(
        lambda shard: _pack_shard(shard, capacity, max_dead_ends),
        "row long, sequence_id long, offset long",
    )

    passthrough_cols = [
        F.col("given")[name].alias(name)
        for name in pieces.drop("sequence_id", "offset").columns
    ]
    return indexed_df.join(assignments_df, "row").select(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its packed ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences_df = assigned_pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        ).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def _pack_shard(shard: pa.Table, capacity: int, max_dead_ends: int) -> pa.Table:
    shard = shard.sort_by("turn")
    lengths = shard["length"].to_numpy()
    if not 1 <= lengths[0] <= lengths[-1] <= capacity:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    bins = pack_bins(lengths[lengths < capacity].tolist(), capacity, max_dead_ends)
    bins += [(capacity,)] * int((lengths == capacity).sum())

    sizes = np.array([size for items in bins for size in items])
    n_items = [len(items) for items in bins]
    sequence_index = np.repeat(np.arange(len(bins)), n_items)
    global_offsets = lengths_to_offsets(sizes)
    offset = (
        global_offsets[:-1]
        - global_offsets[lengths_to_offsets(n_items)][sequence_index]
    )
    length_order = np.argsort(sizes, kind="stable")
    sequence_id = shard["shard"][0].as_py() << 32 | sequence_index[length_order]
    return pa.table(
        {
            "row": shard["row"],
            "sequence_id": sequence_id,
            "offset": offset[length_order],
        }
    )
