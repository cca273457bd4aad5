"""Distributed histogram-based gradient boosting that trains the models of all folds together.

Binned rows are cached on the executors with their current score under each model. Each tree level takes one
aggregation, shared by all folds. The reducers that merge the histograms also choose the splits, and only the splits
are collected. Because scores are updated incrementally, the cost per round is constant, and training can pause for
evaluation and resume. MLlib's boosting offers neither, and does not support missing values.

The first two levels share a pass: the second is computed speculatively from a predicted root split, and is kept only
if the actual root histogram gives the same split. On a misprediction, that model repeats the pass while others proceed.

Gradients are quantized to fixed point so that sums are exact. The trees therefore do not depend on how the rows
are partitioned, or on the order in which tasks finish.
"""

import gc
import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate, islice
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from riskloom.functions.aggregates import ROW_COUNT
from riskloom.functions.missing import equals
from riskloom.functions.sql import quote
from riskloom.model.bin_index import BinIndex, dequantize, pack_terms
from riskloom.model.binning import Bins
from riskloom.model.boosted_trees import NO_SPLIT, BoostedTrees, Trees, to_probability
from riskloom.model.settings import BoostingSettings
from riskloom.model.splitting import find_best_split, leaf_value, node_sums
from riskloom.model.training_table import (
    FEATURES,
    TrainingTable,
    as_matrix,
    slice_batches,
)
from riskloom.operators.columns import project
from riskloom.operators.folds import FOLD
from riskloom.operators.rollup import aggregate

ROUNDS_PER_SPAN = 100
"""Maximum number of boosting rounds between score checkpoints."""

_PASSES_PER_REFRESH = 20
_BLOCK_ROWS = 16_384
_MIN_VALUES_PER_TASK = 1_000_000
_MAX_VALUES_PER_TASK = 200_000_000
_MERGE_FAN_IN = 64
_NODES_PER_SWEEP = 10
_MAX_TRACKED_OBJECTS = 20_000
_ALL_ROWS = -1

_Sums = dict[tuple[int, int], np.ndarray]
"""Maps (pass, level) to the root histogram, or to the histograms of all left children on that level."""


@dataclass(frozen=True)
class _Block:
    """A block of training rows. ``draws`` holds id hashes for sampling, and ``scores`` the log-odds per fold model."""

    bins: BinIndex
    labels: np.ndarray
    folds: np.ndarray
    draws: np.ndarray
    scores: dict[int, np.ndarray]

    @classmethod
    def from_fields(cls, fields: dict) -> "_Block":
        """Deserialize a block from the output of ``to_fields``."""
        return cls(**fields | {"bins": BinIndex(**fields["bins"])})

    def to_fields(self) -> dict:
        """Serialize the block to a plain dict that any task can unpickle."""
        return vars(self) | {"bins": vars(self.bins) | {"_columns": {}}}

    def after(self, trees: Mapping[int, Trees]) -> "_Block":
        """Return a copy with ``trees`` applied to the scores. Models not in ``trees`` are finished and are dropped."""
        scores = {
            fold: reduce(add, self.bins.steps(new_trees), self.scores[fold])
            for fold, new_trees in trees.items()
        }
        return replace(self, scores=scores)


@dataclass(frozen=True)
class _DraftTree:
    """The in-progress ``tree`` after ``rounds`` rounds, with ``levels`` finalized. Speculative if ``levels`` is 0."""

    rounds: int
    levels: int
    tree: Trees

    def next_levels(self, depth: int) -> range:
        """Return the levels whose histograms the next pass computes."""
        return range(self.levels, min(max(self.levels + 1, 2), depth))


class Booster:
    """Incrementally trains one model for each of ``folds`` on the labelled rows outside that fold.

    Use it as a context manager to unpersist the cached rows on exit.
    """

    def __init__(
        self, table: TrainingTable, folds: Sequence[int], settings: BoostingSettings
    ):
        self.rounds = 0
        self._table, self._settings = table, settings
        exprs = {
            "label": equals(quote(table.label), 1),
            "draw": f"xxhash64({', '.join(map(quote, table.ids))})",
        }
        df = project(table.dealt_rows(), [FEATURES, FOLD], exprs)
        class_counts = aggregate(df, [FOLD, "label"], {"n_rows": ROW_COUNT}).collect()
        n_rows = sum(row.n_rows for row in class_counts)

        def count_train_rows(held_out_fold: int, label: bool) -> float:
            return (
                sum(
                    row.n_rows
                    for row in class_counts
                    if row[FOLD] != held_out_fold and row.label == label
                )
                or 0.5
            )

        self._bases = {
            fold: math.log(count_train_rows(fold, True) / count_train_rows(fold, False))
            for fold in folds
        }
        self._trees = {
            fold: Trees.blank(settings.max_rounds, settings.max_depth) for fold in folds
        }
        n_values = n_rows * len(table.features)
        df = df.coalesce(n_values // _MIN_VALUES_PER_TASK + 1)
        sample_df = df.filter(
            f"pmod(draw, {max(n_rows, 1)}) < {settings.bin_sample_rows}"
        )
        self._bins = Bins.fit(sample_df, len(table.features), settings.max_bins)
        self._tasks = _task_count(
            n_values, df.sparkSession.sparkContext.defaultParallelism
        )
        self._cached: list[RDD] = []
        self._blocks = _to_blocks(df, self._bins, self._bases, self._tasks)
        self._rounds_in_blocks = dict.fromkeys(folds, 0)
        self._drafts = {
            fold: _DraftTree(0, 0, Trees.blank(1, settings.max_depth)) for fold in folds
        }

    def __enter__(self) -> "Booster":
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def grow(
        self, n_rounds: int, folds: Sequence[int], *, with_training_rows: bool = False
    ) -> DataFrame:
        """Add ``n_rounds`` trees to the models of ``folds``. All other models are finished and cannot be resumed.

        Returns a lazy DataFrame with one row per model and held-out row: ``fold``, ``held_out``, ``label`` and
        ``stages``, the score after each new tree. Set ``with_training_rows`` to include training rows too.
        """
        start_rounds = dict.fromkeys(folds, self.rounds)
        start_blocks = self._refresh(folds)
        start_blocks.checkpoint()
        self._grow_until(self.rounds + n_rounds, folds)
        scores = start_blocks.flatMap(
            partial(
                _iter_staged_scores,
                self._since(start_rounds, folds),
                with_training_rows,
            )
        )
        schema = f"{FOLD} int, held_out boolean, label int, stages array<double>"
        return self._table.rows.sparkSession.createDataFrame(
            scores, schema, verifySchema=False
        )

    def model(self, fold: int) -> BoostedTrees:
        """Return the model for ``fold`` with all rounds trained so far."""
        trees = self._bins.in_values(self._trees[fold][: self.rounds])
        return BoostedTrees(self._table.features, self._bases[fold], trees)

    def _since(
        self, first: Mapping[int, int], folds: Iterable[int]
    ) -> dict[int, Trees]:
        return {
            fold: self._trees[fold][first[fold] : self._drafts[fold].rounds]
            for fold in folds
        }

    def _refresh(self, folds: Iterable[int]) -> RDD:
        """Apply recent trees to the cached scores so that each pass has few trees to re-evaluate."""
        recent = self._since(self._rounds_in_blocks, folds)
        self._blocks = self._blocks.map(partial(_apply_trees, recent)).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._rounds_in_blocks = {fold: self._drafts[fold].rounds for fold in recent}
        self._cached.append(self._blocks)
        return self._blocks

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()

    def _grow_until(self, rounds: int, folds: Sequence[int]) -> None:
        settings = self._settings
        starts = self._bins.starts
        n_reducers = min(len(folds), self._tasks)
        shuffles = []
        pass_no = 0
        while active_folds := {
            model: fold
            for model, fold in enumerate(folds)
            if self._drafts[fold].rounds < rounds
        }:
            if pass_no and pass_no % _PASSES_PER_REFRESH == 0:
                self._refresh(folds)
            drafts = {model: self._drafts[fold] for model, fold in active_folds.items()}
            recent = self._since(self._rounds_in_blocks, active_folds.values())
            compute_sums = partial(
                _compute_left_histograms, recent, drafts, pass_no, starts, settings
            )
            shuffles.append(
                _preaggregate_histograms(
                    self._blocks.mapPartitions(compute_sums), self._tasks
                ).partitionBy(n_reducers)
            )
            # Earlier levels are re-read from their shuffle outputs, which are co-partitioned.
            histograms = reduce(RDD.union, shuffles).partitionBy(n_reducers)
            for model, *update in histograms.mapPartitions(
                partial(_grow_levels, drafts, starts, settings)
            ).collect():
                self._record(active_folds[model], *update)
            n_needed = max(max(self._drafts[fold].levels for fold in folds) - 1, 0)
            while len(shuffles) > n_needed:
                shuffles.pop(0).cleanShuffleDependencies()
            self._release(keep=1)
            pass_no += 1
        self.rounds = rounds

    def _record(
        self, fold: int, finished_tree: dict | None, levels: int, draft: dict
    ) -> None:
        rounds = self._drafts[fold].rounds
        if finished_tree:
            for name, values in finished_tree.items():
                getattr(self._trees[fold], name)[rounds] = values[0]
            rounds += 1
        self._drafts[fold] = _DraftTree(rounds, levels, Trees(**draft))


def fit_boosted_trees(table: TrainingTable, settings: BoostingSettings) -> BoostedTrees:
    """Fit ``settings.max_rounds`` trees to all labelled rows. No rows are held out, so there is no early stopping."""
    with Booster(table, [_ALL_ROWS], settings) as booster:
        while booster.rounds < settings.max_rounds:
            booster.grow(
                min(ROUNDS_PER_SPAN, settings.max_rounds - booster.rounds), [_ALL_ROWS]
            )
        return booster.model(_ALL_ROWS)


def _task_count(n_values: int, n_cores: int) -> int:
    """Choose a low task count, since each task emits fixed-size histograms. Large tables use full waves of tasks."""
    n_waves = n_values // (n_cores * _MAX_VALUES_PER_TASK) + 1
    return min(n_values // _MIN_VALUES_PER_TASK + 1, n_waves * n_cores)


def _to_blocks(
    df: DataFrame, bins: Bins, base_scores: Mapping[int, float], n_tasks: int
) -> RDD:
    """Convert rows to an RDD of block dicts. A cached RDD avoids query planning for thousands of short jobs.

    Every job waits for its largest task, so rows are repartitioned evenly after binning has reduced their size. Each
    partition is sorted by fold so that a model can skip blocks containing only its held-out rows.
    """

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            binned = [row.tobytes() for row in bins.apply(as_matrix(batch[FEATURES]))]
            yield batch.drop_columns(FEATURES).append_column(
                "bins", pa.array(binned, pa.binary())
            )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BLOCK_ROWS):
            binned = np.frombuffer(
                b"".join(batch["bins"].to_pylist()), bins.dtype
            ).reshape(batch.num_rows, -1)
            columns = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("label", FOLD, "draw")
            ]
            scores = {
                fold: np.full(batch.num_rows, base)
                for fold, base in base_scores.items()
            }
            block = _Block(BinIndex.build(binned, bins.starts), *columns, scores)
            yield pa.record_batch({"block": [pickle.dumps(block.to_fields())]})

    binned_df = df.mapInArrow(
        bin_features, df.drop(FEATURES).schema.add("bins", "binary")
    ).repartition(n_tasks, "draw")
    return (
        binned_df.sortWithinPartitions(FOLD)
        .mapInArrow(pack_blocks, "block binary")
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def _apply_trees(trees: Mapping[int, Trees], fields: dict) -> dict:
    return _Block.from_fields(fields).after(trees).to_fields()


def _freeze_imports() -> None:
    """Exclude imported libraries from garbage collection, which runs after each task and can dominate short tasks."""
    if len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
        gc.freeze()


def _draw(
    round_index: int, starts: np.ndarray, settings: BoostingSettings
) -> tuple[np.ndarray, np.uint64]:
    """Return a round's feature subsampling mask and the odd hash multiplier used for row subsampling."""
    rng = np.random.default_rng([settings.seed, round_index])
    n_features = len(starts) - 1
    feature_mask = rng.permutation(n_features) < max(
        round(settings.feature_fraction * n_features), 1
    )
    return feature_mask, rng.integers(2**63, dtype=np.uint64) * 2 + 1


def _compute_left_histograms(
    recent: Mapping[int, Trees],
    drafts: Mapping[int, _DraftTree],
    pass_no: int,
    starts: np.ndarray,
    settings: BoostingSettings,
    partition: Iterable[dict],
) -> Iterator[tuple[int, _Sums]]:
    """Yield each model's index and this partition's histogram sums for the next levels of its draft tree."""
    _freeze_imports()
    totals = {
        model: {
            (pass_no, level): np.zeros((max(2**level // 2, 1), 3, starts[-1]), np.int64)
            for level in draft.next_levels(settings.max_depth)
        }
        for model, draft in drafts.items()
    }
    multipliers = {
        model: _draw(draft.rounds, starts, settings)[1]
        for model, draft in drafts.items()
    }

    def iter_node_terms(block: _Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for model, (fold, trees) in zip(drafts, recent.items(), strict=True):
            if not (is_training := block.folds != fold).any():
                continue
            is_sampled = (
                block.draws.view(np.uint64) * multipliers[model]
                <= settings.row_fraction * 2.0**64
            )
            probs = to_probability(block.after({fold: trees}).scores[fold])
            terms = pack_terms(probs - block.labels, probs * (1 - probs)) * (
                is_sampled & is_training
            )
            for (_, level), left_sums in totals[model].items():
                nodes = next(block.bins.descend(drafts[model].tree, level))
                for position, total in enumerate(left_sums):
                    yield total, terms * (nodes == 2 * position)

    for fields in partition:
        block = _Block.from_fields(fields)
        node_terms = iter_node_terms(block)
        while batch := list(islice(node_terms, _NODES_PER_SWEEP)):
            batch_totals, batch_terms = zip(*batch, strict=True)
            for total, sums in zip(
                batch_totals, block.bins.sums(np.stack(batch_terms)), strict=True
            ):
                total += sums
    yield from totals.items()


def _merge_level_sums(first: _Sums, second: _Sums) -> _Sums:
    return {**first, **{key: first.get(key, 0) + sums for key, sums in second.items()}}


def _preaggregate_histograms(parts: RDD, n_parts: int) -> RDD:
    """Tree-reduce each model's ``n_parts`` partial histograms until a single task can merge the remainder."""

    def salt_keys(
        n_groups: int, partition_index: int, records: Iterable[tuple]
    ) -> Iterator[tuple]:
        return (((model, partition_index % n_groups), sums) for model, sums in records)

    while n_parts > _MERGE_FAN_IN:
        n_parts = math.ceil(n_parts / _MERGE_FAN_IN)
        merged = parts.mapPartitionsWithIndex(partial(salt_keys, n_parts)).reduceByKey(
            _merge_level_sums, n_parts
        )
        parts = merged.map(lambda record: (record[0][0], record[1]))
    return parts


def _grow_levels(
    drafts: Mapping[int, _DraftTree],
    starts: np.ndarray,
    settings: BoostingSettings,
    parts: Iterable[tuple[int, _Sums]],
) -> Iterator[tuple]:
    """Merge the partial histograms of all tasks and levels so far, and yield each model's index and tree update."""
    _freeze_imports()
    merged = {}
    for model, sums in parts:
        merged[model] = _merge_level_sums(merged.get(model, {}), sums)
    for model in merged.keys() & drafts.keys():
        # Keep the latest pass for each level; earlier ones belong to stale drafts.
        left_sums = {
            level: merged[model][pass_no, level]
            for pass_no, level in sorted(merged[model])
        }
        yield model, *_finalize_levels(drafts[model], left_sums, starts, settings)


def _finalize_levels(
    draft: _DraftTree,
    left_sums: Mapping[int, np.ndarray],
    starts: np.ndarray,
    settings: BoostingSettings,
) -> tuple[dict | None, int, dict]:
    """Return the finished tree's fields (None if unfinished), and the next draft's finalized level count and fields."""
    depth, (feature_mask, _) = settings.max_depth, _draw(draft.rounds, starts, settings)
    tree = draft.tree if draft.levels else Trees.blank(1, depth)
    levels = draft.next_levels(depth)
    sums = left_sums[0]
    for level in range(levels.stop):
        if level:
            if _root(tree) != _root(draft.tree):
                return None, 0, vars(tree)
            # Histogram subtraction: the right child is the parent minus the left child.
            sums = np.stack(
                [left_sums[level], sums - left_sums[level]], axis=1
            ).reshape(2**level, 3, -1)
        if level in levels:
            _split_level(tree, dequantize(sums), starts, feature_mask, settings)
    if levels.stop < depth:
        return None, levels.stop, vars(tree)
    speculative_tree, (feature_mask, _) = Trees.blank(1, depth), _draw(
        draft.rounds + 1, starts, settings
    )
    _split_level(
        speculative_tree,
        _expected_root(tree, dequantize(sums), starts),
        starts,
        feature_mask,
        settings,
    )
    return vars(tree), 0, vars(speculative_tree)


def _root(tree: Trees) -> tuple:
    return tree.features[0, 0], tree.thresholds[0, 0], tree.missing_right[0, 0]


def _expected_root(
    tree: Trees, histograms: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Estimate the next tree's root histogram from the histograms of the last level of ``tree``.

    A row's gradient changes by about its Hessian times its leaf value. The leaf value is known for the bins of a
    node's split feature; all other bins use the node's Hessian-weighted mean.
    """
    expected = histograms.sum(axis=0, keepdims=True)
    for position, (left, right) in enumerate(tree.log_odds.reshape(-1, 2)):
        node = (0, len(histograms) - 1 + position)
        hessians = histograms[position, 1]
        score_deltas = np.full(starts[-1], left)
        if (feature := tree.features[node]) != NO_SPLIT:
            feature_bins = slice(*starts[feature : feature + 2])
            goes_right = (
                np.arange(feature_bins.stop - feature_bins.start)
                > tree.thresholds[node]
            )
            goes_right[0] = tree.missing_right[node]
            feature_deltas = np.where(goes_right, right, left)
            score_deltas[:] = (feature_deltas * hessians[feature_bins]).sum() / (
                hessians[feature_bins].sum() or 1
            )
            score_deltas[feature_bins] = feature_deltas
        expected[0, 0] += score_deltas * hessians
    return expected


def _split_level(
    tree: Trees,
    histograms: np.ndarray,
    starts: np.ndarray,
    feature_mask: np.ndarray,
    settings: BoostingSettings,
) -> None:
    """Split one level of a single ``tree`` in place, and propagate each new child's value to the leaves below it."""
    children = tree.log_odds.reshape(len(histograms), 2, -1)
    for position, histogram in enumerate(histograms):
        left = right = total = node_sums(histogram, starts)
        if split := find_best_split(histogram, starts, feature_mask, settings):
            node = (0, len(histograms) - 1 + position)
            (
                tree.features[node],
                tree.thresholds[node],
                tree.missing_right[node],
                left,
            ) = split
            right = total - left
        children[position] = [
            [leaf_value(left, settings)],
            [leaf_value(right, settings)],
        ]


def _iter_staged_scores(
    trees: Mapping[int, Trees], with_training_rows: bool, fields: dict
) -> Iterator[tuple]:
    block = _Block.from_fields(fields)
    for fold, new_trees in trees.items():
        rows = np.flatnonzero((block.folds == fold) | with_training_rows)
        if not len(rows):
            continue
        _, *stages = (
            scores[rows]
            for scores in accumulate(
                block.bins.steps(new_trees), initial=block.scores[fold]
            )
        )
        is_held_out = (block.folds[rows] == fold).tolist()
        labels = block.labels[rows].astype(int).tolist()
        for held_out, label, scores in zip(
            is_held_out, labels, np.column_stack(stages), strict=True
        ):
            yield fold, held_out, label, scores.tolist()
