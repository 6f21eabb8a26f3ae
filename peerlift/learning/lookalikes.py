"""Approximate nearest-neighbour search for clinics, by cosine similarity of their product mixes.

Each pass sorts the clinics by a random-hyperplane locality-sensitive hash (LSH), which places similar
baskets close together (Charikar, 2002), then runs an exact search within consecutive blocks. Block size
is fixed regardless of how many clinics share a basket, so each pass is linear in the number of clinics.
More passes are run, with larger blocks, until the target recall is reached on a panel: a sample of
clinics whose true neighbours are found by brute-force search.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from peerlift.columns import CLINIC_ID
from peerlift.functions.frames import aggregate, derive_columns, union_all
from peerlift.functions.literals import is_in
from peerlift.operators.windows import over, choose_window_strategy_by_size
from peerlift.sources.scratch import materialize

# Pickle the block search code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PEER_ID = "peer_account_number"

_PAIRS_SCHEMA = f"{CLINIC_ID} long, {PEER_ID} long, similarity double"
_PANEL_SIZE = 256
_NUM_HYPERPLANES = 62
_WIDEST_BLOCK, _AT_ONCE = 16_384, 512
_SIMILARITY_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _SparseMixMatrix:
    """L2-normalised product mixes in sparse coordinate (COO) format, with a row per clinic and a column per item."""

    ids: np.ndarray
    rows: np.ndarray
    items: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, mixes: pd.DataFrame) -> _SparseMixMatrix:
        rows = np.repeat(np.arange(len(mixes)), [len(mix) for mix in mixes["mix"]])
        items, values = (
            np.concatenate([np.empty(0, np.int32), *mixes[name]])
            for name in ("items", "mix")
        )
        return cls(
            mixes[CLINIC_ID].to_numpy(),
            rows,
            items,
            values / np.sqrt(np.bincount(rows, values**2))[rows],
        )

    def cosines(self, other: _SparseMixMatrix) -> np.ndarray:
        """Compute pairwise cosine similarities, densifying only the shared items, one chunk at a time."""
        similarity = np.zeros((len(self.ids), len(other.ids)))
        shared_items = np.intersect1d(self.items, other.items)
        for start in range(0, len(shared_items), _AT_ONCE):
            chunk = shared_items[start : start + _AT_ONCE]
            similarity += self._dense(chunk) @ other._dense(chunk).T
        return similarity.round(12)

    def _dense(self, items: np.ndarray) -> np.ndarray:
        dense = np.zeros((len(self.ids), len(items)))
        mask = np.isin(self.items, items)
        dense[self.rows[mask], np.searchsorted(items, self.items[mask])] = self.values[
            mask
        ]
        return dense

    def nearest_among(self, candidates: _SparseMixMatrix, k: int) -> pd.DataFrame:
        similarity = self.cosines(candidates)
        similarity[self.ids[:, None] == candidates.ids] = -1
        k = min(k, len(candidates.ids))
        top_indices = np.argpartition(similarity, -k, axis=1)[:, -k:]
        top_scores = np.take_along_axis(similarity, top_indices, axis=1).ravel()
        pairs = pd.DataFrame(
            {
                CLINIC_ID: self.ids.repeat(k),
                PEER_ID: candidates.ids[top_indices].ravel(),
                "similarity": top_scores,
            }
        )
        return pairs[top_scores >= 0]


def find_lookalike_clinics(
    mixes: DataFrame, n_peers: int = 5, recall: float = 0.97, block_size: int = 1024
) -> DataFrame:
    """Return ``n_peers`` ranked approximate nearest neighbours per clinic, with exact cosine similarities.

    For the panel clinics, at least a ``recall`` fraction of the results are as similar as the clinic's true k-th peer.
    """
    if block_size < 2 * (n_peers + 1):
        raise ValueError(
            f"Blocks of {block_size} clinics are too small to find {n_peers} peers"
        )
    if not 0 <= recall <= 1:
        raise ValueError(f"recall must be from 0 to 1, not {recall}")
    mixes = materialize(mixes.selectExpr(CLINIC_ID, "items", "mix"))
    n_clinics = mixes.count()
    panel = _SparseMixMatrix.of(
        derive_columns(mixes, lot=f"xxhash64({CLINIC_ID})")
        .orderBy("lot")
        .limit(_PANEL_SIZE)
        .toPandas()
    )
    thresholds = {
        row[CLINIC_ID]: row.similarity
        for row in _exact_kth_similarity(mixes, panel, n_peers).collect()
    }

    previous_results: list[DataFrame] = []
    passes = range(0)
    while True:
        passes = range(
            passes.stop,
            passes.stop + 1 + 2 * math.ceil(math.log2(max(n_clinics / block_size, 1))),
        )
        candidates = _search_blocks(
            mixes.join(
                _assign_blocks(mixes, n_clinics, panel, passes, block_size), CLINIC_ID
            ),
            n_peers,
        )
        top_peers = materialize(
            _top_k_peers(union_all([candidates, *previous_results]), n_peers)
        )
        panel_rows = top_peers.where(is_in(CLINIC_ID, thresholds)).collect()
        if sum(
            row.similarity >= thresholds[row[CLINIC_ID]] - _SIMILARITY_TOLERANCE
            for row in panel_rows
        ) >= recall * len(panel_rows):
            return top_peers
        previous_results = [top_peers]
        block_size = max(block_size, min(2 * block_size, _WIDEST_BLOCK))


def _top_k_peers(pairs: DataFrame, n_peers: int) -> DataFrame:
    deduplicated = aggregate(
        pairs.repartition(CLINIC_ID), [CLINIC_ID, PEER_ID], similarity="max(similarity)"
    )
    ranked = derive_columns(
        deduplicated,
        peer_rank=f"row_number() {over([CLINIC_ID], ['-similarity', PEER_ID])}",
    )
    return ranked.where(f"peer_rank <= {n_peers}").selectExpr(
        CLINIC_ID, "peer_rank", PEER_ID, "similarity"
    )


def _search_blocks(blocked_mixes: DataFrame, n_peers: int) -> DataFrame:
    def search_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CLINIC_ID)
        block = _SparseMixMatrix.of(pdf)
        chunks = (
            pdf[start : start + _AT_ONCE] for start in range(0, len(pdf), _AT_ONCE)
        )
        return pd.concat(
            _SparseMixMatrix.of(chunk).nearest_among(block, n_peers) for chunk in chunks
        )

    return blocked_mixes.groupBy("number", "block").applyInPandas(
        search_block, _PAIRS_SCHEMA
    )


def _exact_kth_similarity(
    mixes: DataFrame, panel: _SparseMixMatrix, n_peers: int
) -> DataFrame:
    """Return each panel clinic's similarity to its k-th nearest peer, using brute-force search."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        candidates = [
            panel.nearest_among(_SparseMixMatrix.of(batch), n_peers)
            for batch in batches
        ]
        if candidates:
            yield pd.concat(candidates).sort_values("similarity").groupby(
                CLINIC_ID
            ).tail(n_peers)

    return aggregate(
        _top_k_peers(mixes.mapInPandas(search_partition, _PAIRS_SCHEMA), n_peers),
        [CLINIC_ID],
        similarity="min(similarity)",
    )


def _assign_blocks(
    mixes: DataFrame,
    n_clinics: int,
    panel: _SparseMixMatrix,
    passes: range,
    block_size: int,
) -> DataFrame:
    """Assign each clinic a ``block`` per pass ``number`` by splitting the hash order into equal-sized ranges."""

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        panel_cosines = panel.cosines(panel)
        for batch in map(_SparseMixMatrix.of, batches):
            cosines = batch.cosines(panel)
            for pass_number in passes:
                hashes = _hyperplane_hashes(cosines, panel_cosines, pass_number)
                yield pd.DataFrame(
                    {CLINIC_ID: batch.ids, "number": pass_number, "code": hashes}
                )

    hashed = mixes.mapInPandas(hash_batches, f"{CLINIC_ID} long, number int, code long")
    order_by = ["code", f"xxhash64({CLINIC_ID}, number)", CLINIC_ID]
    windows = choose_window_strategy_by_size(
        mixes.sparkSession, n_clinics * len(passes), largest_group=n_clinics
    )
    ranked = windows.row_number(hashed, "place", ["number"], order_by)
    return ranked.selectExpr(
        CLINIC_ID,
        "number",
        f"(place - 1) * {math.ceil(n_clinics / block_size)} div {max(n_clinics, 1)} AS block",
    )


def _hyperplane_hashes(
    cosines: np.ndarray, panel_cosines: np.ndarray, seed: int
) -> np.ndarray:
    """Compute hashes with one bit per hyperplane from cosine similarities to the panel.

    Each normal vector is a random contrast of the panel's baskets, so it points in a direction in which
    baskets actually vary. Each hyperplane splits the panel at its median.
    """
    contrasts = np.random.default_rng(seed).standard_normal(
        (len(panel_cosines), _NUM_HYPERPLANES)
    )
    contrasts -= contrasts.mean(axis=0)
    bits = (cosines @ contrasts - np.median(panel_cosines @ contrasts, axis=0)).round(
        9
    ) > 0
    return bits @ (1 << np.arange(_NUM_HYPERPLANES))
