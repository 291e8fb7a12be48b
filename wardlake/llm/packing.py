"""Pack document pieces into training sequences with bounded-space online best-fit bin packing.

The algorithm follows Csirik and Johnson, "Bounded space on-line bin packing: best is better than
first", 2001: each piece goes to the open sequence where it leaves the least free space, and the
fullest sequence is closed when too many are open. Pieces are hashed into shards, and each shard is
streamed through its own packer, so memory usage is independent of input size.

Each shard is processed in batches ("waves") sorted by descending length. This behaves like best-fit
decreasing within a wave, and partially filled sequences stay open for the next wave.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.selection import all_columns, unique_column_name
from wardlake.operators.joins import find_hot_keys

MAX_OPEN_SEQUENCES = 1_024
PIECES_PER_SHARD = 16_384

_PIECES_PER_WAVE_AND_OPEN_SEQUENCE = 4
_SEQUENCE_BITS = 32


class BestFitPacker:
    """Best-fit bin packer with at most `max_open_bins` open bins, indexed by free space.

    Bit f of `_occupied` is set while an open bin has exactly f free space. An item's best fit is
    the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._open_limit = max_open_bins
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self._occupied = 0
        self.open_bins = self.bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin ID and the item's offset within it."""
        if length is None or not 0 < length <= self._capacity:
            raise ValueError(
                f"every piece must have a length from 1 to {self._capacity}"
            )
        if candidate_mask := self._occupied >> length:
            free_space = length + _lowest_set_bit(candidate_mask)
            bin_id = self._take(free_space)
        else:
            if self.open_bins == self._open_limit and length < self._capacity:
                self._take(_lowest_set_bit(self._occupied))
            free_space, bin_id = self._capacity, self.bins
            self.bins += 1
        if free_space > length:
            self._put(free_space - length, bin_id)
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._occupied ^= 1 << free_space
        self.open_bins -= 1
        return bins.pop()

    def _put(self, free_space: int, bin_id: int) -> None:
        self._by_free_space[free_space].append(bin_id)
        self._occupied |= 1 << free_space
        self.open_bins += 1


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    docs: DataFrame | None = None,
    open_sequences: int = MAX_OPEN_SEQUENCES,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` within it to each (`doc_id`, `piece`, `length`) row.

    Pieces are contiguous from offset 0, and no sequence exceeds `capacity`. Ties in length are
    broken by ID. An ID with more rows than `spark.wardlake.hotKeyRows` is salted across several
    shards; without such hot keys, the result is independent of partitioning. Pass the source `docs`
    to plan the shards from their IDs alone, which saves two passes over the pieces.

    Duplicate rows, such as those produced by mixing, are packed once per occurrence and spread
    across waves to keep them apart. Null IDs are treated like any other ID. A length that is null
    or outside [1, `capacity`] raises an error. Other columns pass through, but an existing
    `sequence_id` or `offset` is overwritten. Empty input gives an empty result.
    """
    if open_sequences < 1:
        raise ValueError("at least one sequence must be open")
    doc_id = F.col("doc_id").cast(pieces.schema["doc_id"].dataType)
    doc_ids = (pieces if docs is None else docs).select(doc_id)
    row_count = doc_ids.count()
    hot_keys = find_hot_keys(doc_ids, ["doc_id"])
    num_shards = max(math.ceil(row_count / pieces_per_shard), 1)
    pieces_per_wave = _PIECES_PER_WAVE_AND_OPEN_SEQUENCE * open_sequences
    num_waves = max(math.ceil(row_count / num_shards / pieces_per_wave), 1)
    # Assign shards to partitions round-robin. Hashing would overload some and leave others empty.
    num_partitions = min(
        num_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    pieces = pieces.drop("sequence_id", "offset")
    salt_col, shard_col, wave_col, placement_col = (
        unique_column_name(pieces, x) for x in ("salt", "shard", "wave", "place")
    )
    row_hash = F.shiftrightunsigned(
        F.xxhash64("doc_id", "piece", "length", F.nullifzero(salt_col)), 1
    )
    copy_number = F.row_number().over(
        Window.partitionBy(shard_col, "doc_id", "piece").orderBy("length")
    )
    sorted_pieces = (
        hot_keys.with_salt(pieces, ["doc_id"], salt_col)
        .withColumn(shard_col, (row_hash % num_shards).cast("int"))
        .repartitionById(num_partitions, shard_col)
        .withColumn(
            wave_col, (F.shiftright(row_hash, _SEQUENCE_BITS) + copy_number) % num_waves
        )
        .sortWithinPartitions(shard_col, wave_col, F.desc("length"), "doc_id", "piece")
    )

    # Send only shard IDs and lengths to Python. Token IDs stay in the JVM, which can spill them.
    @F.arrow_udf("struct<sequence_id bigint, offset bigint>")
    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_shard = packer = None
        for shard_ids, lengths in batches:
            sequence_ids, offsets = [], []
            for shard_id, length in zip(shard_ids.to_pylist(), lengths.to_pylist()):
                if shard_id != current_shard:
                    current_shard = shard_id
                    packer = BestFitPacker(capacity, open_sequences)
                bin_id, offset = packer.place(length)
                sequence_ids.append(shard_id << _SEQUENCE_BITS | bin_id)
                offsets.append(offset)
            yield pa.StructArray.from_arrays(
                [sequence_ids, offsets], ["sequence_id", "offset"]
            )

    packed = sorted_pieces.withColumn(
        placement_col, assign_sequences.asNondeterministic()(shard_col, "length")
    )
    return packed.select(*all_columns(pieces), f"{placement_col}.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces and their token `ids` into one training row per `sequence_id`.

    Each row has the concatenated `ids` and the pieces' `doc_ids` and `offsets` for attention masks.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
