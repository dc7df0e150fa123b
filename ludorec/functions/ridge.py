"""Batched ridge regression over many small problems, one per player or game.

Each problem finds the vector ``x`` that minimises the sum of ``(r - x.y)^2 + reg_param * |x|^2``
over its ratings ``r`` and their fixed factor vectors ``y`` (Zhou et al., 2008). The ratings
reduce to one row of sufficient statistics, called *sums* in this module::

    [count, sum of r^2, sum of r * y ..., upper triangle of the sum of y * y' ...]

These statistics are additive, so partial aggregates from any number of tasks can be merged.
"""

import math
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

# Matrix cells per numpy call: large enough to amortise call overhead, small enough to fit in cache.
CELLS_PER_CALL = 1 << 17
# Maximum number of fixed vectors for which all pairwise dot products are precomputed.
MAX_PRECOMPUTED_VECTORS = 512
# Up to this many multiplications, computing a Gram matrix directly is cheaper than a matmul call.
SMALL_GRAM = 2048
# Up to this rank, vectors are too short for efficient numpy loops, so vectorise over pairs instead.
LOW_RANK = 8
# Systems with at most this many unknowns use batched elimination if the batch is large enough.
SMALL_SYSTEM = 40
# Replaces a zero weight to avoid division by zero; its effect is far below double precision.
NEGLIGIBLE_WEIGHT = 1e-60
# Relative error in solved vectors attributable to floating-point rounding alone.
ROUNDING_TOLERANCE = 1e-14


class ProblemBatch(NamedTuple):
    """Problems with similar pair counts, as matrices with one row per problem id in ``members``.

    Each cell is a (player, game) pair: its fixed vector's row index, rating count and rating sum.
    """

    members: np.ndarray
    fixed_rows: np.ndarray
    weight: np.ndarray
    total: np.ndarray

    @property
    def width(self) -> int:
        """Number of cells per problem, including padding."""
        return self.weight.shape[1]


class RidgeProblems(NamedTuple):
    """Per-problem rating counts and sums of squares, plus the batches that hold all pairs."""

    counts: np.ndarray
    squares: np.ndarray
    stacks: list[ProblemBatch]


class RatingStats(NamedTuple):
    """Rating count and sum of squares per problem id (``owners``) and pair category (``kinds``)."""

    owners: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray
    squares: np.ndarray


class Marks(NamedTuple):
    """Sparse encoding of cell categories: the mode, a bitmap of exceptions, and their values."""

    usual: int
    exceptions: np.ndarray
    kinds: np.ndarray

    @classmethod
    def of(cls, categories: np.ndarray, weight: np.ndarray) -> "Marks":
        """Encode cell categories, ignoring those of zero-weight cells."""
        mode = int(np.bincount(categories[weight != 0], minlength=1).argmax())
        is_exception = (categories != mode) & (weight != 0)
        return cls(mode, np.packbits(is_exception), categories[is_exception])

    def among(self, selected: np.ndarray, n_cells: int) -> np.ndarray:
        """Return a boolean mask of the cells whose category is selected."""
        mask = np.full(n_cells, selected[self.usual])
        mask[np.flatnonzero(np.unpackbits(self.exceptions).view(bool))] = selected.take(
            self.kinds
        )
        return mask


class SharedRidgeProblems(NamedTuple):
    """Problems shared by several models, each training on a subset of the pair categories.

    ``marks`` holds the encoded cell categories of each batch.
    """

    stacks: list[ProblemBatch]
    marks: list[Marks]
    tallies: RatingStats

    def only(self, selected: np.ndarray) -> RidgeProblems:
        """Return the problems with zero weight for all pairs outside the selected categories."""
        problem_ids, categories, *totals = self.tallies
        stats_mask = selected.take(categories)
        counts, squares = (
            np.bincount(problem_ids, values * stats_mask) for values in totals
        )
        if selected.all():
            return RidgeProblems(counts, squares, self.stacks)
        batches = []
        for (members, fixed_rows, weight, total), encoding in zip(
            self.stacks, self.marks
        ):
            cell_mask = encoding.among(selected, weight.size).reshape(weight.shape)
            batches.append(
                ProblemBatch(members, fixed_rows, weight * cell_mask, total * cell_mask)
            )
        return RidgeProblems(counts, squares, batches)


class Penalty(NamedTuple):
    """Regularisation and confidence weighting for one model.

    ``alpha`` and ``background`` are set for implicit feedback only (Hu, Koren and Volinsky, 2008).
    ``background`` is the Gram matrix of all fixed vectors, which accounts for every pair at
    confidence 1, and ``alpha`` is the additional confidence given to observed pairs.
    """

    reg_param: float
    alpha: float = 0.0
    background: np.ndarray | None = None


class Solution(NamedTuple):
    """Per-problem solution vector, squared error and contribution to the model's objective."""

    vectors: np.ndarray
    squared_errors: np.ndarray
    objectives: np.ndarray


def build_problems(
    problem_ids: np.ndarray,
    fixed_rows: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
    squares: np.ndarray,
) -> RidgeProblems:
    """Group pairs by zero-based problem id. Zero-weight pairs only register their problem id."""
    batches = [
        ProblemBatch(*batch)
        for batch in _batch_by_owner(problem_ids, weight, [fixed_rows, weight, total])
    ]
    return RidgeProblems(
        np.bincount(problem_ids, weight), np.bincount(problem_ids, squares), batches
    )


def build_shared_problems(
    problem_ids: np.ndarray,
    fixed_rows: np.ndarray,
    weight: np.ndarray,
    total: np.ndarray,
    squares: np.ndarray,
    categories: np.ndarray | None,
    is_active: np.ndarray,
) -> SharedRidgeProblems:
    """Like ``build_problems``, with a category id per pair (``None`` if all models use all pairs).

    Pairs where ``is_active`` is false involve a zero vector, so they only add to the rating stats.
    """
    columns = [fixed_rows, weight, total] + ([] if categories is None else [categories])
    raw_batches = list(_batch_by_owner(problem_ids, weight * is_active, columns))
    encodings = (
        []
        if categories is None
        else [Marks.of(batch[4], batch[2]) for batch in raw_batches]
    )
    categories = np.zeros_like(problem_ids) if categories is None else categories
    n_categories = categories.max() + 1
    keys, groups = np.unique(
        problem_ids * n_categories + categories, return_inverse=True
    )
    stats = (
        *np.divmod(keys, n_categories),
        np.bincount(groups, weight),
        np.bincount(groups, squares),
    )
    batches = [ProblemBatch(*batch[:4]) for batch in raw_batches]
    return SharedRidgeProblems(batches, encodings, RatingStats(*map(_downcast, stats)))


def sums_width(rank: int) -> int:
    """Return the length of a row of sufficient statistics for the given rank."""
    return 2 + rank * (rank + 3) // 2


def accumulate_sums(
    problems: RidgeProblems, fixed: np.ndarray, out: np.ndarray, rows: np.ndarray
) -> None:
    """Add each problem's sufficient statistics to ``out`` in place, at its index in ``rows``."""
    rank = fixed.shape[1]
    upper_indices = np.flatnonzero(np.tri(rank, dtype=bool).T)
    out[rows, :2] += np.column_stack([problems.counts, problems.squares])
    compute_products = _products_by_axis if rank <= LOW_RANK else _products_by_vector
    for members, gram, rhs in compute_products(_pieces(problems.stacks, rank), fixed):
        triangle = gram.reshape(len(members), -1).take(upper_indices, axis=1)
        out[rows[members], 2:] += np.concatenate([rhs[..., 0], triangle], axis=1)


def gram_sums(vectors: np.ndarray) -> np.ndarray:
    """Pack the Gram matrix of the vectors into one row of sufficient statistics."""
    rank = vectors.shape[1]
    return np.concatenate(
        [np.zeros(2 + rank), (vectors.T @ vectors)[np.triu_indices(rank)]]
    )


def spanning_basis(vectors: np.ndarray) -> np.ndarray:
    """Return orthonormal basis columns that span each vector up to its own rounding error.

    Returns the identity if the vectors have full rank. An explicit-feedback solution lies in the
    span of the fixed vectors, so it can be computed in this basis. Strong regularisation quickly
    reduces a model's effective rank.
    """
    scales = np.abs(vectors).max(axis=1, keepdims=True)
    if np.isfinite(scales).all():
        scaled = vectors / np.where(scales > 0, scales, 1)
        _, singular_values, vh = np.linalg.svd(scaled, full_matrices=False)
        rank = max(
            np.count_nonzero(singular_values > ROUNDING_TOLERANCE * singular_values[0]),
            1,
        )
        if rank < vectors.shape[1]:
            return vh[:rank].T
    return np.eye(vectors.shape[1])


def unpack_sums(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows of sufficient statistics into Gram matrices and right-hand sides."""
    rank = (math.isqrt(8 * sums.shape[1] - 7) - 3) // 2
    return sums.take(_gram_indices(rank), axis=1), sums[:, 2 : 2 + rank, None]


def solve_sums(sums: np.ndarray, penalty: Penalty) -> Solution:
    """Solve one or more problems from their fully aggregated sufficient statistics."""
    solutions = [
        _solve_sums(sums[chunk], penalty) for chunk in _chunk_slices(*sums.shape)
    ]
    return Solution(*map(np.concatenate, zip(*solutions)))


def solve_problems(
    problems: RidgeProblems, fixed: np.ndarray, penalty: Penalty
) -> np.ndarray:
    """Return the solution vectors for problems whose pairs are all available locally.

    Problems with fewer pairs than dimensions, as is typical for players, use the equivalent dual
    system. Its size is the number of pairs, so high ranks cost little more than low ones.
    """
    rank = fixed.shape[1]
    padded = _with_zero_row(fixed)
    vectors = np.zeros((len(problems.counts), rank))
    ridges = penalty.reg_param * np.maximum(problems.counts, 1)
    dual_batches = [batch for batch in problems.stacks if batch.width < rank]
    primal_batches = [batch for batch in problems.stacks if batch.width >= rank]

    if penalty.background is None:
        dot_products = (
            fixed @ fixed.T
            if dual_batches and len(fixed) <= MAX_PRECOMPUTED_VECTORS
            else None
        )
        for batch in _pieces(dual_batches, rank if dot_products is None else None):
            vectors[batch.members] = _solve_dual(
                batch, fixed, dot_products, ridges[batch.members]
            )
    elif dual_batches:
        eigenvalues, eigenvectors = np.linalg.eigh(penalty.background)
        columns = eigenvectors.T @ fixed.T
        for batch in _pieces(dual_batches, rank):
            diagonals = eigenvalues.clip(min=0)[:, None] + ridges[batch.members]
            solutions = _solve_implicit_dual(batch, columns, diagonals, penalty.alpha)
            vectors[batch.members] = solutions.T @ eigenvectors.T
    for members, systems in _coalesce_chunks(_normal_equations(primal_batches, padded)):
        if penalty.background is not None:
            systems[:-1] *= penalty.alpha
            systems[:-1] += penalty.background[..., None]
            systems[-1] *= 1 + penalty.alpha
        vectors[members] = _solve_systems(systems, ridges[members]).T
    return vectors


def evaluate_solution(
    problems: RidgeProblems, fixed: np.ndarray, vectors: np.ndarray, penalty: Penalty
) -> Solution:
    """Compute squared errors and objective values for the vectors from ``solve_problems``."""
    explained, fitted_squares, traces = np.zeros((3, len(vectors)))
    padded = _with_zero_row(fixed)
    for batch in _pieces(problems.stacks, fixed.shape[1]):
        design, target = _build_design_matrices(batch, padded)
        fitted = design @ vectors[batch.members, :, None]
        explained[batch.members] = np.einsum("bni,bni->b", fitted, target)
        fitted_squares[batch.members] = np.einsum("bni,bni->b", fitted, fitted)
        traces[batch.members] = np.einsum("bni,bni->b", design, design)
    errors = np.maximum(problems.squares + fitted_squares - 2 * explained, 0.0)
    objectives = (1 + penalty.alpha) * (
        problems.squares - explained
    ) + penalty.reg_param * traces
    return Solution(vectors, errors, objectives)


def _batch_by_owner(
    problem_ids: np.ndarray, weight: np.ndarray, columns: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each batch's problem ids, then each pair column as a matrix with a row per problem."""
    nonzero = np.flatnonzero(weight)
    nonzero = nonzero[np.argsort(problem_ids[nonzero], kind="stable")]
    lengths = np.bincount(problem_ids[nonzero], minlength=problem_ids.max() + 1)
    starts = np.cumsum(lengths) - lengths
    # Pad large problems by up to 25% with zero-weight pairs to limit the number of batches.
    step = np.where(lengths > 16, 1 << (np.frexp(lengths)[1] - 3).clip(0), 1)
    widths = -(-lengths // step) * step
    padded_columns = [_downcast(np.append(values[nonzero], 0)) for values in columns]
    for width in np.unique(widths):
        members = np.flatnonzero(widths == width)
        offsets = np.arange(width)
        indices = np.where(
            offsets < lengths[members, None], starts[members, None] + offsets, -1
        )
        yield _downcast(members), *(values[indices] for values in padded_columns)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast small non-negative integers to the narrowest dtype to shrink cached blocks."""
    if values.max() < 2**32 and np.array_equal(values, np.abs(np.floor(values))):
        return values.astype(np.min_scalar_type(int(values.max())))
    return values


def _chunk_slices(n_problems: int, cells_per_problem: int) -> Iterator[slice]:
    chunk_size = max(1, CELLS_PER_CALL // max(cells_per_problem, 64))
    return (
        slice(start, start + chunk_size) for start in range(0, n_problems, chunk_size)
    )


def _pieces(
    stacks: Iterable[ProblemBatch], rank: int | None, least_width: int = 0
) -> Iterator[ProblemBatch]:
    """Split non-empty batches into chunks sized for a vector (or dot-product row) per pair."""
    for batch in stacks:
        cells_per_problem = max(batch.width, least_width) * (rank or batch.width)
        for chunk in _chunk_slices(
            len(batch.members) if batch.width else 0, cells_per_problem
        ):
            yield ProblemBatch(
                batch.members[chunk].astype(np.intp),
                *(matrix[chunk] for matrix in batch[1:]),
            )


def _with_zero_row(fixed: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros((1, fixed.shape[1])), fixed])


def _build_design_matrices(
    batch: ProblemBatch, padded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the weighted design matrices and targets. Only repeated pairs need scaling."""
    rows = np.add(batch.fixed_rows, 1, dtype=np.intp)
    rows *= batch.weight != 0
    design = padded.take(rows, axis=0)
    target = batch.total.astype(np.float64)
    repeated = np.flatnonzero((batch.weight != 1) & (batch.weight != 0))
    if len(repeated):
        scale = np.sqrt(batch.weight.take(repeated), dtype=np.float64)
        flat_design = design.reshape(-1, padded.shape[1])
        flat_design[repeated] = flat_design.take(repeated, axis=0) * scale[:, None]
        target.reshape(-1)[repeated] /= scale
    return design, target[..., None]


def _gram_matrices(design: np.ndarray) -> np.ndarray:
    """Compute Gram matrices. Copying makes numpy use general matmul, faster for short vectors."""
    return design.mT @ (design.copy() if design.shape[2] <= 32 else design)


def _products_by_vector(
    stacks: Iterable[ProblemBatch], fixed: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each batch's problem ids, Gram matrices and right-hand sides."""
    padded = _with_zero_row(fixed)
    for batch in stacks:
        design, target = _build_design_matrices(batch, padded)
        yield batch.members, _gram_matrices(design), design.mT @ target


def _products_by_axis(
    stacks: Iterable[ProblemBatch], fixed: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Like ``_products_by_vector``, but gather and weight the vectors one dimension at a time."""
    columns = fixed.T.copy()
    for batch in stacks:
        design = columns.take(batch.fixed_rows, axis=1, mode="clip")
        weighted = design * batch.weight.astype(np.float64)
        by_problem = design.transpose(1, 0, 2)
        target = batch.total.astype(np.float64)[..., None]
        yield batch.members, by_problem @ weighted.transpose(
            1, 2, 0
        ), by_problem @ target


def _transpose_cells(matrix: np.ndarray, dtype: type = np.float64) -> np.ndarray:
    """Transpose a batch matrix to put problems on the last axis, where numpy loops are fastest."""
    return matrix.T.astype(dtype, order="C")


def _solve_dual(
    batch: ProblemBatch,
    fixed: np.ndarray,
    dot_products: np.ndarray | None,
    ridges: np.ndarray,
) -> np.ndarray:
    """Solve the dual system; each solution is a linear combination of its pairs' fixed vectors."""
    systems = np.empty((batch.width + 1, batch.width, len(ridges)))
    if dot_products is None:
        design = fixed.take(batch.fixed_rows, axis=0)
        systems[:-1] = (design @ design.mT.copy()).transpose(1, 2, 0)
    else:
        rows = _transpose_cells(batch.fixed_rows, np.intp)
        dot_products.take(
            rows[:, None] * len(fixed) + rows, out=systems[:-1], mode="clip"
        )
    inverse_weight = 1 / np.maximum(_transpose_cells(batch.weight), NEGLIGIBLE_WEIGHT)
    np.multiply(batch.total.T, inverse_weight, out=systems[-1])
    dual_coef = _solve_systems(systems, ridges * inverse_weight).T.copy()[:, None]
    vectors = np.empty((len(ridges), 1, fixed.shape[1]))
    for chunk in _chunk_slices(len(ridges), 2 * batch.width * fixed.shape[1]):
        np.matmul(
            dual_coef[chunk],
            fixed.take(batch.fixed_rows[chunk], axis=0),
            out=vectors[chunk],
        )
    return vectors[:, 0]


def _solve_implicit_dual(
    batch: ProblemBatch, columns: np.ndarray, diagonals: np.ndarray, alpha: float
) -> np.ndarray:
    """Like ``_solve_dual``, for column vectors in the eigenbasis of the background Gram matrix.

    In this basis the background and ridge terms reduce to each problem's ``diagonals``.
    """
    design = columns.take(
        _transpose_cells(batch.fixed_rows, np.intp), axis=1, mode="clip"
    )
    scaled_design = design * (1 / diagonals)[:, None]
    systems = np.empty((batch.width + 1, batch.width, len(batch.members)))
    np.einsum("rib,rjb->ijb", scaled_design, design, out=systems[:-1])
    systems[:-1] *= alpha
    inverse_weight = 1 / np.maximum(_transpose_cells(batch.weight), NEGLIGIBLE_WEIGHT)
    np.multiply(batch.total.T, (1 + alpha) * inverse_weight, out=systems[-1])
    return np.einsum(
        "rib,ib->rb", scaled_design, _solve_systems(systems, inverse_weight)
    )


def _normal_equations(
    stacks: Iterable[ProblemBatch], padded: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of problem ids and normal equations in the layout ``_solve_systems`` expects."""
    rank = padded.shape[1]
    columns = padded[1:].T.copy() if len(padded) <= MAX_PRECOMPUTED_VECTORS else None
    for batch in _pieces(stacks, rank, least_width=rank):
        systems = np.empty((rank + 1, rank, len(batch.members)))
        if columns is not None and batch.width * rank**2 <= SMALL_GRAM:
            design = columns.take(
                _transpose_cells(batch.fixed_rows, np.intp), axis=1, mode="clip"
            )
            np.einsum(
                "inb,nb->ib", design, _transpose_cells(batch.total), out=systems[-1]
            )
            weight = _transpose_cells(batch.weight)
            for i in range(rank):
                np.einsum(
                    "jnb,nb->jb", design[i:], design[i] * weight, out=systems[i, i:]
                )
                systems[i + 1 : -1, i] = systems[i, i + 1 :]
        else:
            design, target = _build_design_matrices(batch, padded)
            systems[:-1] = _gram_matrices(design).transpose(1, 2, 0)
            systems[-1] = (design.mT @ target)[..., 0].T
        yield batch.members, systems


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Concatenate small chunks of same-sized systems to amortise solver call overhead."""
    buffer = []
    for chunk in chunks:
        if 2 * chunk[1].size >= CELLS_PER_CALL:
            yield chunk
            continue
        buffer.append(chunk)
        if 2 * sum(systems.size for _, systems in buffer) >= CELLS_PER_CALL:
            yield tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*buffer))
            buffer = []
    if buffer:
        yield tuple(np.concatenate(arrays, axis=-1) for arrays in zip(*buffer))


def _solve_systems(systems: np.ndarray, ridges: np.ndarray) -> np.ndarray:
    """Solve Gram systems with ``ridges`` added to their diagonals. Overwrites ``systems``.

    The last axis indexes problems, and the last row of each matrix is its right-hand side.
    LAPACK call overhead dominates for small systems, so they use batched column-by-column
    elimination instead. The matrices are positive definite and need no pivoting.
    """
    _, size, n_problems = systems.shape
    pivots = np.einsum("iib->ib", systems[:-1])
    pivots += ridges
    if size > SMALL_SYSTEM or n_problems < SMALL_SYSTEM:
        return np.linalg.solve(systems[:-1].T, systems[-1].T[..., None])[..., 0].T
    for j in range(1, size):
        systems[j:, j] -= np.einsum(
            "ikb,kb->ib", systems[j:, :j], systems[j, :j] / pivots[:j]
        )
    if not pivots.all():
        raise np.linalg.LinAlgError("Singular matrix")
    solutions = systems[-1]
    for j in reversed(range(size)):
        solutions[j] /= pivots[j]
        solutions[:j] -= systems[j, :j] * solutions[j]
    return solutions


def _solve_sums(sums: np.ndarray, penalty: Penalty) -> Solution:
    gram, rhs = unpack_sums(sums)
    vectors = _solve_normal_equations(gram.copy(), rhs, sums[:, 0], penalty)
    errors = sums[:, 1] + (vectors * (gram @ vectors - 2 * rhs)).sum(axis=(1, 2))
    # At the optimum, the squared error plus the solved vector's penalty equals the unexplained
    # sum of squares. The trace term adds the penalty on the fixed vectors.
    unexplained = sums[:, 1] - (vectors * rhs).sum(axis=(1, 2))
    objectives = (1 + penalty.alpha) * unexplained + penalty.reg_param * np.einsum(
        "nii->n", gram
    )
    return Solution(vectors[..., 0], np.maximum(errors, 0.0), objectives)


@cache
def _gram_indices(rank: int) -> np.ndarray:
    """Return the index of each Gram matrix entry within a row of sufficient statistics."""
    rows, columns = np.triu_indices(rank)
    indices = np.empty((rank, rank), dtype=np.intp)
    indices[rows, columns] = indices[columns, rows] = np.arange(
        2 + rank, sums_width(rank)
    )
    return indices


def _solve_normal_equations(
    gram: np.ndarray, rhs: np.ndarray, counts: np.ndarray, penalty: Penalty
) -> np.ndarray:
    """Solve the regularised normal equations. May overwrite ``gram``."""
    if penalty.background is not None:
        gram = penalty.alpha * gram + penalty.background
        rhs = (1 + penalty.alpha) * rhs
    # A problem without ratings has a zero right-hand side, so any positive ridge term yields zero.
    np.einsum("nii->ni", gram)[...] += (
        penalty.reg_param * np.maximum(counts, 1)[:, None]
    )
    return np.linalg.solve(gram, rhs)
