"""Turn candidate groups into verified edges, using bounded-size tiles instead of one row per pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.arrays import to_list_array
from holdfast.llm.dedup.sketches import (
    CHUNK_BYTES,
    MinHashSettings,
    compute_shingle_sets,
)
from holdfast.llm.support.groups import rebatch_by_key
from holdfast.llm.support.texts import byte_sequences, iter_text_chunks
from holdfast.operators.skew import salted_join
from holdfast.session import materialize

# Approximate number of documents per block. A tile holds two blocks from the same group.
BLOCK_ROWS = 256


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split groups into tiles so that any two members share a tile, unless both are on their group's main side.

    Blocks are numbered from 0, with the main side's blocks last. A group of duplicates with a few unrelated
    documents therefore costs one row per member, regardless of its size.
    """
    n_other_blocks = F.ceil(F.col("other_rows") / BLOCK_ROWS)
    n_main_blocks = F.ceil(F.col("main_rows") / BLOCK_ROWS)
    is_main = F.col("side") == F.col("main_side")
    row_hash = F.xxhash64("doc_id", "group")
    block = F.col("block")
    other_block = F.col("other_block")
    return (
        members.withColumn(
            "block",
            F.when(is_main, n_other_blocks + F.pmod(row_hash, n_main_blocks)).otherwise(
                F.pmod(row_hash, n_other_blocks)
            ),
        )
        .withColumn(
            "other_block",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_main, n_other_blocks).otherwise(
                        n_other_blocks + n_main_blocks
                    )
                    - 1,
                )
            ),
        )
        .where(block != other_block)
        .withColumn(
            "tile",
            F.xxhash64(
                "group", F.least(block, other_block), F.greatest(block, other_block)
            ),
        )
        .select("tile", "band", "side", "doc_id")
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, settings: MinHashSettings
) -> np.ndarray:
    """Return the row indices of the cross-side pairs in each tile that pass the sketch filters.

    A pair that also shares an earlier band is skipped, because that band handles it.
    """
    tile, side, band, size = (
        batch[name].to_numpy() for name in ("tile", "side", "band", "n_shingles")
    )
    signature = byte_sequences(batch["signature"]).values.reshape(
        batch.num_rows, settings.bands, settings.band_rows
    )
    parity = (
        byte_sequences(batch["parity"])
        .values.reshape(batch.num_rows, -1)
        .copy()
        .view(np.uint64)
    )
    min_matches = settings.least_agreement()
    pairs = [np.empty((2, 0), np.int64)]
    rows_after = np.searchsorted(tile, tile, "right") - np.arange(batch.num_rows) - 1
    starts = np.arange(batch.num_rows)
    for offset in range(1, rows_after.max() + 1):
        starts = starts[rows_after[starts] >= offset]
        left = starts[side[starts] != side[starts + offset]]
        size_sum = size[left] + size[left + offset]
        hamming_distance = np.bitwise_count(parity[left] ^ parity[left + offset]).sum(
            axis=1, dtype=np.int64
        )
        left = left[settings.is_link((size_sum - hamming_distance) // 2, size_sum)]
        hash_matches = signature[left] == signature[left + offset]
        first_band = hash_matches.all(axis=2).argmax(axis=1)
        left = left[
            (hash_matches.sum(axis=(1, 2)) >= min_matches) & (first_band >= band[left])
        ]
        pairs.append(np.stack([left, left + offset]))
    return np.concatenate(pairs, axis=1)


def _filter_candidates(tiles: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Keep the documents that appear in a candidate pair.

    ``partners`` lists a document's candidates with smaller ids, and ``is_partner`` marks documents in such a list.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            smaller, larger = _find_candidate_pairs(batch, settings)
            counts = np.bincount(larger, minlength=batch.num_rows)
            is_partner = np.zeros(batch.num_rows, bool)
            is_partner[smaller] = True
            partners = to_list_array(
                counts, batch["doc_id"].take(smaller[np.argsort(larger, kind="stable")])
            )
            columns = {
                "tile": batch["tile"],
                "doc_id": batch["doc_id"],
                "partners": partners,
                "is_partner": is_partner,
            }
            yield pa.record_batch(columns).filter(is_partner | (counts > 0))

    sorted_df = tiles.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return sorted_df.mapInArrow(
        filter_batches,
        "tile long, doc_id long, partners array<long>, is_partner boolean",
    )


class _PairVerifier:
    """Verifies a tile's pairs on their full shingle sets, using union-find to skip pairs that are already connected."""

    def __init__(self, settings: MinHashSettings):
        self._settings = settings
        self._sets = {}
        self._parents = {}

    def _root(self, doc_id: int) -> int:
        while (parent := self._parents.get(doc_id, doc_id)) != doc_id:
            self._parents[doc_id], doc_id = self._parents.get(parent, parent), parent
        return doc_id

    def _confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return self._settings.is_link(intersection_size, len(left) + len(right))

    def add(
        self, doc_id: int, shingles: np.ndarray, partners: list[int], is_partner: bool
    ) -> list[int]:
        """Add the tile's next document and return the ids in `partners` that gain an edge to it."""
        matched_ids = []
        for partner in partners:
            if self._root(partner) != self._root(doc_id) and self._confirms(
                self._sets[partner], shingles
            ):
                self._parents[self._root(doc_id)] = self._root(partner)
                matched_ids.append(partner)
        if is_partner:
            self._sets[doc_id] = shingles.copy()
        return matched_ids


def _verify_candidates(candidates: DataFrame, settings: MinHashSettings) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_tile, verifier = None, None
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            sets = compute_shingle_sets(chunk["text"], settings.shingle_words)
            edges = []
            for i, row in enumerate(chunk.drop_columns("text").to_pylist()):
                if row["tile"] != current_tile:
                    current_tile = row["tile"]
                    verifier = _PairVerifier(settings)
                matched_ids = verifier.add(
                    row["doc_id"], sets.sequence(i), row["partners"], row["is_partner"]
                )
                edges += [(row["doc_id"], partner) for partner in matched_ids]
            yield pa.record_batch(
                list(np.array(edges, np.int64).reshape(-1, 2).T), ["larger", "smaller"]
            )

    sorted_df = candidates.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return sorted_df.mapInArrow(verify_batches, "larger long, smaller long")


def find_cross_side_edges(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return (larger, smaller) edges that connect every similar pair of documents on different sides of a group.

    `members` has doc_id, group, side and band (the first band the group is responsible for), plus the group-level
    columns main_side, main_rows and other_rows. Signatures are verified first, and only the remaining documents are
    fetched and compared on their full shingle sets. Each tile emits fewer edges than it has documents.
    """
    tiles = materialize(_assign_tiles(members))
    candidates = materialize(
        _filter_candidates(
            salted_join(tiles, sketches.drop("digest"), ["doc_id"], "tile"), settings
        )
    )
    return _verify_candidates(
        salted_join(candidates, texts, ["doc_id"], "tile"), settings
    )
