"""Build a sequence packing plan from a histogram of chunk lengths.

Lengths are rounded up to a few size classes, and all short patterns of classes that fill a sequence are enumerated.
Non-negative least squares determines how often to repeat each pattern to cover the histogram (Krell,
Kosec, Perez and Fitzgibbon, 2021). The counts are rounded down, and the remaining chunks are packed using
best-fit decreasing. Time and memory depend on the sequence length, not on the number of chunks.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

Layout = tuple[int, ...]

SIZE_CLASSES = 128
PATTERN_DEPTH = 4


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Counter[Layout]:
    """Return the number of sequences per layout of lengths, placing every chunk in the histogram exactly once."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    num_classes = min(SIZE_CLASSES, capacity)
    demand = np.zeros(num_classes + 1)
    for length, count in histogram.items():
        demand[-(-length * num_classes // capacity)] += count
    # Depth-limited patterns may not fit all short chunks. Singleton patterns absorb the excess, leaving it to best fit.
    singletons = [
        (size_class, *[0] * (PATTERN_DEPTH - 1))
        for size_class in range(1, num_classes // PATTERN_DEPTH + 1)
    ]
    patterns = np.array(
        [*_patterns(num_classes, PATTERN_DEPTH, num_classes), *singletons]
    )
    unplaced = UnplacedPieces(histogram)
    plan = Counter()
    for pattern_index, repeats in sorted(fit_pattern_counts(patterns, demand).items()):
        limits = (
            np.cumsum(np.trim_zeros(patterns[pattern_index])) * capacity // num_classes
        )
        for layout, num_sequences in unplaced.fill(
            limits.tolist(), capacity - capacity // num_classes, int(repeats + 1e-6)
        ):
            plan[layout] += num_sequences
    return _best_fit(plan, unplaced.counts, capacity)


def _patterns(total: int, num_parts: int, max_class: int) -> Iterator[Layout]:
    """Yield all descending tuples of ``num_parts`` size classes up to ``max_class`` that sum to ``total``.

    Class 0 denotes an empty slot.
    """
    if num_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_class), -(-total // num_parts) - 1, -1):
        yield from (
            (first, *rest) for rest in _patterns(total - first, num_parts - 1, first)
        )


def fit_pattern_counts(patterns: np.ndarray, demand: np.ndarray) -> dict[int, float]:
    """Return the positive repeat counts, keyed by row of ``patterns``, that best approximate the per-class ``demand``.

    Uses the Lawson-Hanson active-set method, which selects no more patterns than there are size classes.
    """
    selected = np.empty(0, int)
    repeats = np.empty(0)
    residual = demand.copy()
    tolerance = 1e-9 * max(demand.max(), 1)
    for _ in range(30 * len(demand)):
        gains = residual[patterns].sum(axis=1)
        gains[selected] = 0
        if gains.max() <= tolerance:
            break
        selected = np.append(selected, gains.argmax())
        repeats = np.append(repeats, 0)
        while True:
            design_matrix = np.zeros((len(demand), len(selected)))
            np.add.at(
                design_matrix,
                (patterns[selected], np.arange(len(selected))[:, None]),
                patterns[selected] > 0,
            )
            unconstrained = np.linalg.solve(
                design_matrix.T @ design_matrix, design_matrix.T @ demand
            )
            is_negative = unconstrained < 0
            if not is_negative.any():
                break
            step = np.min(repeats[is_negative] / (repeats - unconstrained)[is_negative])
            repeats += step * (unconstrained - repeats)
            keep_mask = ~is_negative | (repeats > tolerance)
            selected = selected[keep_mask]
            repeats = repeats[keep_mask]
        repeats = unconstrained
        residual = demand - design_matrix @ unconstrained
    return dict(zip(selected.tolist(), repeats.tolist()))


class UnplacedPieces:
    """Chunks not yet assigned to a sequence, tracked as ``counts`` by length."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self._lengths = sorted(self.counts)

    def fill(
        self, limits: list[int], fill_threshold: int, num_sequences: int
    ) -> Iterator[tuple[Layout, int]]:
        """Allocate chunks to up to ``num_sequences`` sequences whose first n chunks total at most ``limits[n - 1]``.

        Each slot gets the longest chunk that fits, so slack from rounding up one chunk carries over to the next.
        Stops early when the remaining chunks would fill a sequence with ``fill_threshold`` tokens or fewer.
        """
        while (
            num_sequences
            and sum(layout := self._fullest(limits, limits[-1] - fill_threshold))
            > fill_threshold
        ):
            required = Counter(layout)
            count = min(
                num_sequences,
                *(
                    self.counts[length] // per_sequence
                    for length, per_sequence in required.items()
                ),
            )
            for length, per_sequence in required.items():
                self.counts[length] -= count * per_sequence
                if not self.counts[length]:
                    self._lengths.remove(length)
            num_sequences -= count
            yield layout, count

    def _fullest(self, limits: list[int], slack: int) -> Layout:
        """Return the fullest layout found by lowering the second-to-last limit by fewer than ``slack`` tokens."""
        best = self._longest_fitting(limits)
        for reduction in range(1, slack if len(limits) > 1 else 0):
            if sum(best) == limits[-1]:
                break
            best = max(
                best,
                self._longest_fitting(
                    [*limits[:-2], limits[-2] - reduction, limits[-1]]
                ),
                key=sum,
            )
        return best

    def _longest_fitting(self, limits: list[int]) -> Layout:
        layout = ()
        for limit in limits:
            index = bisect_right(self._lengths, limit - sum(layout)) - 1
            while (
                index >= 0
                and layout.count(self._lengths[index])
                == self.counts[self._lengths[index]]
            ):
                index -= 1
            layout += (self._lengths[index],) if index >= 0 else ()
        return layout


def _best_fit(
    plan: Counter[Layout], remaining: Mapping[int, int], capacity: int
) -> Counter[Layout]:
    """Add the remaining chunks to a plan using best-fit decreasing, filling sequences with the same layout in bulk."""
    by_free_space: dict[int, Counter[Layout]] = defaultdict(Counter)
    free_spaces: list[int] = []

    def add_layout(layout: Layout, num_sequences: int) -> None:
        if layout and num_sequences:
            free_space = capacity - sum(layout)
            if not by_free_space[free_space]:
                insort(free_spaces, free_space)
            by_free_space[free_space][layout] += num_sequences

    def pop_best_fit(length: int, num_chunks: int) -> tuple[Layout, int]:
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            return (), num_chunks
        entry = by_free_space[free_spaces[index]].popitem()
        if not by_free_space[free_spaces[index]]:
            del free_spaces[index]
        return entry

    for layout, num_sequences in plan.items():
        add_layout(layout, num_sequences)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            layout, num_sequences = pop_best_fit(length, count)
            per_sequence = min((capacity - sum(layout)) // length, count)
            num_filled = min(num_sequences, count // per_sequence)
            add_layout(layout + (length,) * per_sequence, num_filled)
            add_layout(layout, num_sequences - num_filled)
            count -= num_filled * per_sequence
    return Counter(
        {
            layout: num_sequences
            for layouts in by_free_space.values()
            for layout, num_sequences in layouts.items()
        }
    )
