"""Distributed fitting of paired models with too many identity weights to collect on every pass.

As in MLlib's ALS, weights are partitioned into *shards* of consecutive slots and games into *blocks*. On each pass, a
shard sends each block the weights its games reference and receives their gradients. Games are shuffled only once.

The optimiser takes the same steps as ``paired``. Every L-BFGS step is a linear combination of past preconditioned
gradients, so those stay on their shards and the driver computes a step from their inner products alone (Chen, Wang and
Zhou, "Large-scale L-BFGS using MapReduce"). A model's identity weights are collected to the driver only by ``take``.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.matrices import to_list_array, to_matrix
from matchcast.models.paired import (
    MAX_ITERATIONS,
    TYPICAL_CURVATURE,
    PairedModels,
    LbfgsSolver,
    loss_sums,
    init_solvers,
)
from matchcast.models.roster import UNKNOWN_SLOT, SLOT_SIGNS
from matchcast.models.sums import Batches
from matchcast.runtime import get_shared_dir

log = logging.getLogger(__name__)

# Up to this many identity weights across all models, collecting their gradients is cheaper than shuffling them.
MAX_COLLECTED_WEIGHTS = 1 << 17
# Models are fitted in the same passes as long as their combined identity weights stay within this limit.
MAX_WEIGHTS_IN_PASS = 1 << 25
VALUES_PER_BLOCK = 1 << 26

_COLUMNS = ("features", "slots", "label", "subsets")


@contextmanager
def solved(
    models: PairedModels, rows: DataFrame, tolerance: float
) -> Iterator["PairedModels | ShardedModels"]:
    """Fit like ``models.fit``, sharding large models. Call ``mean_losses`` and ``take`` inside the ``with`` block."""
    if (
        models.coefficients[models.design.identities.start :].size
        <= MAX_COLLECTED_WEIGHTS
    ):
        yield models.fit(rows, tolerance)
        return
    with ExitStack() as cache_stack:
        sharded = ShardedModels(models, rows, cache_stack)
        sharded.minimise(tolerance)
        yield sharded


class _ShardLayout(NamedTuple):
    """Partitioning scheme for slots and games. A slot has ``n_terms`` weights: a main effect and one per gate.

    Teams are bucketed into ``n_pools`` pools, and a block holds the games between two pools. The weights of a team,
    and of personnel who stay with it, are therefore replicated to only about the square root of the number of blocks.
    """

    n_slots: int
    n_terms: int
    n_pools: int

    @property
    def n_parts(self) -> int:
        """The number of blocks, which is also the number of shards."""
        return math.comb(self.n_pools, 2)

    def slots(self, shard: int) -> range:
        shard_size = math.ceil(self.n_slots / self.n_parts)
        return range(self.n_slots)[shard * shard_size : (shard + 1) * shard_size]

    def zeros(self, shard: int, n_models: int) -> np.ndarray:
        return np.zeros((n_models, self.n_terms, len(self.slots(shard))))

    def by_model(self, coefficients: np.ndarray) -> np.ndarray:
        """Reshape the identity rows of a coefficient matrix to the shard layout: ``(model, term, slot)``."""
        return coefficients.T.reshape(coefficients.shape[1], self.n_terms, -1)

    def cuts(self, slots: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Yield each shard with its slice of the sorted ``slots``."""
        for shard in range(self.n_parts):
            yield shard, slice(
                *np.searchsorted(
                    slots, [self.slots(shard).start, self.slots(shard).stop]
                )
            )

    def blocks(self, slots: np.ndarray) -> np.ndarray:
        home, away = (slots[:, :2] % self.n_pools).T
        away = np.where(home == away, (home + 1) % self.n_pools, away)
        low = np.minimum(home, away)
        high = np.maximum(home, away)
        return high * (high - 1) // 2 + low


class _GameBlocks(NamedTuple):
    """The ``batches`` of each block, and per-shard routing tables (``routes``) listing the slots each block needs."""

    batches: RDD
    routes: RDD


class _Penalties(NamedTuple):
    """Penalty and trainable mask per model and term. ``subsets`` holds row indices into a shard's curvatures."""

    values: np.ndarray
    is_free: np.ndarray
    subsets: list[int]

    def preconditioned(
        self, gradients: np.ndarray, curvatures: np.ndarray
    ) -> np.ndarray:
        return gradients * (self.is_free / (curvatures[self.subsets] + self.values))


class _SubspaceSolver(LbfgsSolver):
    """L-BFGS solver whose vectors hold the dense coefficients, then one factor for each pass's identity gradient."""

    def __init__(self, dense_solver: LbfgsSolver, n_dense: int):
        padding = np.zeros(MAX_ITERATIONS)
        diagonal = dense_solver.inverse_rest[
            : n_dense - len(dense_solver.inverse_block)
        ]
        start = np.append(dense_solver.accepted[:n_dense], padding)
        penalties = np.append(dense_solver.penalties[:n_dense], padding)
        super().__init__(
            start,
            penalties,
            dense_solver.inverse_block,
            np.append(diagonal, np.ones(MAX_ITERATIONS)),
        )
        self.n_dense = n_dense
        self.passes = []
        self.products = np.zeros((0, 0))

    def factors(self, vector: np.ndarray) -> np.ndarray:
        return vector[self.n_dense : self.n_dense + len(self.passes)]

    def dot(self, step: np.ndarray, gradient: np.ndarray) -> float:
        return step[: self.n_dense] @ gradient[: self.n_dense] + self.factors(
            step
        ) @ self.products @ self.factors(gradient)

    def learn_pass(
        self, loss: float, dense_gradient: np.ndarray, inner_products: np.ndarray
    ) -> None:
        """Record a pass, given the new gradient's inner products with the gradients of all passes (its own last)."""
        self.passes.append(len(inner_products) - 1)
        self.products = np.pad(self.products, (0, 1))
        self.products[-1] = self.products[:, -1] = inner_products[self.passes]
        self.learn(
            loss,
            np.append(
                dense_gradient, np.arange(MAX_ITERATIONS) == len(self.passes) - 1
            ),
        )


def _shuffle_messages(messages: RDD, layout: _ShardLayout) -> RDD:
    """Shuffle ``(receiver, (sender, payload))`` records into one list of payloads per partition, sorted by sender."""

    def sort_by_sender(received: Iterable[tuple]) -> Iterator[list]:
        yield [
            payload
            for _, payload in sorted(map(itemgetter(1), received), key=itemgetter(0))
        ]

    return messages.partitionBy(layout.n_parts, int).mapPartitions(
        sort_by_sender, preservesPartitioning=True
    )


def _union_copartitioned(*rdds: RDD) -> RDD:
    """Union co-partitioned RDDs. Partitioning is preserved, and each partition chains the RDDs' items in order."""
    return rdds[0].context.union(list(rdds))


def _map_shards(func: Callable[[int, Iterator], Any], *rdds: RDD) -> RDD:
    return _union_copartitioned(*rdds).mapPartitionsWithIndex(
        lambda shard, items: [func(shard, items)], True
    )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _get_slot_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return to_matrix(batch["slots"], len(SLOT_SIGNS))


def _compute_hessian_diagonal(models: PairedModels, batches: Batches) -> np.ndarray:
    """Approximate the identity weights' Hessian diagonal, laid out like ``loss_sums``. Expects one model per subset."""
    sums = np.zeros((len(models.problems), models.design.size + 2))
    for batch in batches:
        for (model_id,), _, terms in models.by_subset(batch):
            np.add.at(sums[model_id], terms.places.ravel(), terms.values.ravel() ** 2)
    return TYPICAL_CURVATURE * sums.T


class ShardedModels:
    """Paired models whose identity weights stay on the executors until ``cache_stack`` is closed."""

    def __init__(self, models: PairedModels, rows: DataFrame, cache_stack: ExitStack):
        design = models.design
        sc = rows.sparkSession.sparkContext
        get_shared_dir(rows.sparkSession)
        self._models = models
        self._caches = cache_stack
        self._n_dense = design.identities.start
        n_values = rows.count() * (design.width + len(SLOT_SIGNS))
        n_blocks = max(sc.defaultParallelism, math.ceil(n_values / VALUES_PER_BLOCK))
        n_pools = (math.isqrt(8 * n_blocks + 1) + 1) // 2
        self._grid = layout = _ShardLayout(
            design.n_slots, 1 + len(design.identity_gates), n_pools
        )
        self._games = self._in_blocks(rows)
        # One entry per pass: the IDs of the active models and their sharded gradients.
        self._passes: list[tuple[list[int], RDD]] = []

        dense_design = replace(design, n_slots=1)
        dense_models = replace(
            models,
            design=dense_design,
            coefficients=models.coefficients[: dense_design.size],
        )
        masked_df = rows.withColumn(
            "slots", F.array_repeat(F.lit(UNKNOWN_SLOT), len(SLOT_SIGNS))
        ).select(*_COLUMNS)
        self._searches = [
            _SubspaceSolver(solver, self._n_dense)
            for solver in init_solvers(dense_models, masked_df)
        ]

        initial_weights = layout.by_model(models.coefficients[self._n_dense :])
        warm_starts = [
            (shard, (0, initial_weights[..., span]))
            for shard, span in layout.cuts(np.arange(design.n_slots))
        ]
        self._starts = _shuffle_messages(
            sc.parallelize(warm_starts if initial_weights.any() else []), layout
        )

        model_id_by_subset = {
            problem.subset: model_id for model_id, problem in enumerate(models.problems)
        }
        self._subsets = list(model_id_by_subset)
        zeros = _map_shards(
            lambda shard, _: layout.zeros(shard, len(model_id_by_subset)),
            self._games.routes,
        )
        sums = self._summed(
            self._games,
            list(model_id_by_subset.values()),
            zeros,
            _compute_hessian_diagonal,
        )
        self._curvatures = self._cached(
            sums.map(itemgetter(0), preservesPartitioning=True)
        )

    def minimise(self, tolerance: float) -> None:
        """Optimise every model until no step exceeds ``tolerance``."""
        for group in self._groups():
            self._minimise(group, tolerance)

    def mean_losses(self, rows: DataFrame) -> list[float | None]:
        """Return each model's mean log-loss on its subset of the rows, or None if the subset is empty."""
        game_blocks, means = self._in_blocks(rows), []
        for group in self._groups():
            weights = self._trials(group).map(itemgetter(0), preservesPartitioning=True)
            sums = self._summed(game_blocks, group, weights, loss_sums, wanted=False)
            n_rows, losses = sum(sums.map(itemgetter(1)).collect())[-2:]
            means += [
                float(loss / n) if n else None
                for n, loss in zip(n_rows, losses, strict=True)
            ]
        return means

    def take(self, model_ids: Sequence[int]) -> PairedModels:
        """Collect the given models to the driver."""
        weights = np.concatenate(
            self._trials(model_ids).map(itemgetter(0)).collect(), axis=2
        )
        models = self._dense(model_ids)
        return replace(
            models,
            coefficients=np.vstack(
                [models.coefficients, weights.reshape(len(model_ids), -1).T]
            ),
        )

    def _minimise(self, group: list[int], tolerance: float) -> None:
        active_ids, weights = group, self._trials(group).map(
            itemgetter(0), preservesPartitioning=True
        )
        trials = None
        for n_passes in range(1, MAX_ITERATIONS + 1):
            self._learn(active_ids, weights)
            if trials:
                trials.unpersist()
            trials = self._cached(self._trials(active_ids))
            dense_steps = [
                np.abs(self._searches[model_id].step[: self._n_dense]).max()
                for model_id in active_ids
            ]
            is_active = (
                np.max([dense_steps, *trials.map(itemgetter(1)).collect()], axis=0)
                >= tolerance
            )
            active_ids = np.compress(is_active, active_ids).tolist()
            if not active_ids:
                n_coefficients = self._models.design.size
                log.info(
                    "fitted %d models of %d coefficients in %d passes",
                    len(group),
                    n_coefficients,
                    n_passes,
                )
                return
            weights = trials.map(
                lambda trial, is_active=is_active: trial[0][is_active],
                preservesPartitioning=True,
            )
        raise ArithmeticError(
            f"the weights did not converge in {MAX_ITERATIONS} passes"
        )

    def _learn(self, model_ids: list[int], weights: RDD) -> None:
        """Run one pass: checkpoint the models' gradients at ``weights`` and have their solvers compute the next step."""
        penalties = self._penalties(model_ids)
        n_passes = len(self._passes) + 1
        overlaps, gradient_history = self._passes_of(model_ids)

        def apply_l2_penalty(_: int, items: Iterator) -> tuple:
            shard_weights, (gradients, dense_sums) = items
            dense_sums[-1] += (penalties.values * shard_weights**2).sum(axis=(1, 2)) / 2
            return gradients + penalties.values * shard_weights, dense_sums

        def compute_inner_products(_: int, items: Iterator) -> np.ndarray:
            curvatures, (gradients, dense_sums) = next(items), next(items)
            scaled = penalties.preconditioned(gradients, curvatures)
            products = np.zeros((n_passes, len(gradients)))
            products[-1] = np.einsum("mts,mts->m", scaled, gradients)
            for (pass_id, current_rows, past_rows), (past_gradients, _) in zip(
                overlaps, items, strict=True
            ):
                products[pass_id, current_rows] = np.einsum(
                    "mts,mts->m", scaled[current_rows], past_gradients[past_rows]
                )
            return np.vstack([dense_sums, products])

        sums = self._summed(
            self._games, model_ids, weights, loss_sums, penalties.is_free
        )
        latest_gradients = self._cached(_map_shards(apply_l2_penalty, weights, sums))
        latest_gradients.checkpoint()
        totals = sum(
            _map_shards(
                compute_inner_products,
                self._curvatures,
                latest_gradients,
                *gradient_history,
            ).collect()
        )
        if not np.isfinite(totals[: self._n_dense]).all():
            raise ArithmeticError("a scaled feature of a training row is not finite")
        self._passes.append((model_ids, latest_gradients))
        for model_id, model_sums in zip(model_ids, totals.T, strict=True):
            self._searches[model_id].learn_pass(
                model_sums[self._n_dense + 1],
                model_sums[: self._n_dense],
                model_sums[-n_passes:],
            )

    def _trials(self, model_ids: Sequence[int]) -> RDD:
        """Return, per shard, each model's weights at its solver's trial point and its largest absolute step."""
        layout, penalties, (overlaps, gradient_history) = (
            self._grid,
            self._penalties(model_ids),
            self._passes_of(model_ids),
        )
        factors = np.zeros((2, len(model_ids), len(self._passes)))
        for row, solver in enumerate(
            self._searches[model_id] for model_id in model_ids
        ):
            factors[:, row, solver.passes] = solver.factors(
                solver.trial
            ), solver.factors(solver.step)

        def compute_trial_weights(shard: int, items: Iterator) -> tuple:
            warm_starts = next(items)
            curvatures = next(items)
            sums = np.stack([layout.zeros(shard, len(model_ids))] * 2)
            for (pass_id, current_rows, past_rows), (gradients, _) in zip(
                overlaps, items, strict=True
            ):
                for row, past_row in zip(current_rows, past_rows, strict=True):
                    sums[:, row] += (
                        factors[:, row, pass_id, None, None] * gradients[past_row]
                    )
            deltas, steps = penalties.preconditioned(sums, curvatures)
            initial_weights = (
                warm_starts[0][list(model_ids)] * penalties.is_free
                if warm_starts
                else 0
            )
            return initial_weights + deltas, np.abs(steps).max(axis=(1, 2), initial=0)

        return _map_shards(
            compute_trial_weights, self._starts, self._curvatures, *gradient_history
        )

    def _summed(
        self,
        game_blocks: _GameBlocks,
        model_ids: list[int],
        weights: RDD,
        aggregate_fn: Callable[[PairedModels, Batches], np.ndarray],
        wanted: np.ndarray | bool = True,
    ) -> RDD:
        """Aggregate the blocks into per-shard identity sums (masked by ``wanted``) and partial non-identity sums."""
        layout = self._grid
        dense_models = self._dense(model_ids)
        n_dense = self._n_dense

        def send_weights(shard: int, items: Iterator) -> Iterator[tuple]:
            routes, shard_weights = items
            for block, slots in routes:
                yield block, (
                    shard,
                    (
                        slots,
                        shard_weights.take(slots - layout.slots(shard).start, axis=2),
                    ),
                )

        def build_block_models(
            received: list[tuple],
        ) -> tuple[np.ndarray, PairedModels]:
            slots = np.concatenate([part for part, _ in received])
            block_weights = (
                np.concatenate([part for _, part in received], axis=2)
                .reshape(len(model_ids), -1)
                .T
            )
            received.clear()
            design = replace(dense_models.design, n_slots=len(slots))
            return slots, replace(
                dense_models,
                design=design,
                coefficients=np.vstack([dense_models.coefficients, block_weights]),
            )

        def reindex_slots(items: Iterator, slots: np.ndarray) -> Iterator[dict]:
            for _, data in items:
                batch = pa.ipc.open_stream(data).read_next_batch()
                local_slots = to_list_array(
                    np.searchsorted(slots, _get_slot_matrix(batch))
                )
                yield {name: batch[name] for name in _COLUMNS} | {"slots": local_slots}

        def evaluate_block(block: int, items: Iterator) -> Iterator[tuple]:
            if received := next(items):
                slots, models = build_block_models(received)
                sums = aggregate_fn(models, reindex_slots(items, slots))
                identity_sums = layout.by_model(sums[n_dense:-2])
                dense_sums = np.vstack([sums[:n_dense], sums[-2:]])
                for shard, span in layout.cuts(slots):
                    shard_sums = np.ascontiguousarray(
                        np.where(wanted, identity_sums[..., span], 0)
                    )
                    yield shard, (
                        block,
                        (slots[span], shard_sums, dense_sums if shard == block else 0),
                    )

        def merge_partial_sums(shard: int, items: Iterator) -> tuple:
            (received,) = items
            identity_total = layout.zeros(shard, len(model_ids))
            dense_total = np.zeros((n_dense + 2, len(model_ids)))
            for slots, identity_sums, dense_sums in received:
                identity_total[..., slots - layout.slots(shard).start] += identity_sums
                dense_total += dense_sums
            return identity_total, dense_total

        routed_weights = _shuffle_messages(
            _union_copartitioned(game_blocks.routes, weights).mapPartitionsWithIndex(
                send_weights
            ),
            layout,
        )
        partial_sums = _union_copartitioned(
            routed_weights, game_blocks.batches
        ).mapPartitionsWithIndex(evaluate_block)
        return _map_shards(merge_partial_sums, _shuffle_messages(partial_sums, layout))

    def _in_blocks(self, rows: DataFrame) -> _GameBlocks:
        layout = self._grid

        def split_by_block(batches: Batches) -> Batches:
            for batch in batches:
                blocks = layout.blocks(_get_slot_matrix(batch))
                for block in np.unique(blocks).tolist():
                    yield pa.record_batch(
                        {
                            "block": [block],
                            "games": [_serialize_batch(batch.filter(blocks == block))],
                        }
                    )

        def build_routes(block: int, items: Iterator) -> Iterator[tuple]:
            if batch_slots := [
                np.unique(_get_slot_matrix(pa.ipc.open_stream(data).read_next_batch()))
                for _, data in items
            ]:
                slots = np.unique(np.concatenate([[UNKNOWN_SLOT], *batch_slots]))
                for shard, span in layout.cuts(slots):
                    yield shard, (block, (block, slots[span]))

        serialized_df = (
            rows.filter("size(subsets) > 0")
            .select(*_COLUMNS)
            .mapInArrow(split_by_block, "block long, games binary")
        )
        batches = self._cached(
            serialized_df.rdd.map(tuple).partitionBy(layout.n_parts, int)
        )
        return _GameBlocks(
            batches,
            self._cached(
                _shuffle_messages(batches.mapPartitionsWithIndex(build_routes), layout)
            ),
        )

    def _passes_of(self, model_ids: Sequence[int]) -> tuple[list[tuple], list[RDD]]:
        """Return ``(pass_id, current_rows, past_rows)`` and the gradients of each pass with any of the given models."""
        overlaps, gradient_history = [], []
        for pass_id, (past_model_ids, gradients) in enumerate(self._passes):
            if current_rows := [
                row
                for row, model_id in enumerate(model_ids)
                if model_id in past_model_ids
            ]:
                overlaps.append(
                    (
                        pass_id,
                        current_rows,
                        [past_model_ids.index(model_ids[row]) for row in current_rows],
                    )
                )
                gradient_history.append(gradients)
        return overlaps, gradient_history

    def _dense(self, model_ids: Sequence[int]) -> PairedModels:
        """Return the given models with only their dense coefficients."""
        coefficients = np.column_stack(
            [self._searches[model_id].trial[: self._n_dense] for model_id in model_ids]
        )
        return replace(
            self._models,
            problems=[self._models.problems[i] for i in model_ids],
            coefficients=coefficients,
        )

    def _penalties(self, model_ids: Sequence[int]) -> _Penalties:
        problems = [self._models.problems[model_id] for model_id in model_ids]
        n_gates = self._grid.n_terms - 1
        values = np.array(
            [[p.identity_penalty or 1.0, *[p.penalty] * n_gates] for p in problems]
        )
        is_free = np.array(
            [[p.identity_penalty is not None, *[True] * n_gates] for p in problems]
        )
        return _Penalties(
            values[..., None],
            is_free[..., None],
            [self._subsets.index(p.subset) for p in problems],
        )

    def _groups(self) -> list[list[int]]:
        group_size = max(
            MAX_WEIGHTS_IN_PASS // (self._grid.n_slots * self._grid.n_terms), 1
        )
        model_ids = list(range(len(self._searches)))
        return [
            model_ids[start : start + group_size] for start in model_ids[::group_size]
        ]

    def _cached(self, rdd: RDD) -> RDD:
        self._caches.callback(rdd.unpersist)
        return rdd.persist(StorageLevel.MEMORY_AND_DISK)
