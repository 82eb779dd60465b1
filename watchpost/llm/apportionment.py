"""Budget allocation across sources using exact rational arithmetic."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction

_HALF = Fraction(1, 2)


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate the budget by weight, redistributing any excess over a cap to the other entries."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = [index for index, weight in enumerate(weights) if weight]
    for index in sorted(
        nonzero_indices, key=lambda index: caps[index] / weights[index]
    ):
        shares[index] = min(
            budget * weights[index] / remaining_weight, Fraction(caps[index])
        )
        budget -= shares[index]
        remaining_weight -= weights[index]
    return shares


def allocate_sainte_lague(
    votes: Sequence[Fraction], seats: int, caps: Sequence[int]
) -> list[int]:
    """Allocate seats using the Sainte-Lague method, with a cap per entry.

    Each seat goes to the entry with the highest quotient ``votes / (2 * allocated + 1)`` that is
    still below its cap. Ties go to the earlier entry. Seats above a safe quotient are allocated in
    bulk, so the running time does not grow with their number. Increasing the total number of seats
    never reduces any entry's allocation.
    """
    if not any(votes):
        return [0] * len(votes)
    seats_per_vote = max(seats - _HALF * len(votes), 0) / Fraction(sum(votes))
    allocated = [
        min(math.floor(vote * seats_per_vote + _HALF), cap)
        for vote, cap in zip(votes, caps)
    ]

    def make_heap_entry(index: int) -> tuple[Fraction, int]:
        return -Fraction(votes[index], 2 * allocated[index] + 1), index

    heap = sorted(make_heap_entry(index) for index, vote in enumerate(votes) if vote)
    remaining_seats = seats - sum(allocated)
    while remaining_seats and heap:
        _, index = heapq.heappop(heap)
        if allocated[index] < caps[index]:
            allocated[index], remaining_seats = (
                allocated[index] + 1,
                remaining_seats - 1,
            )
            heapq.heappush(heap, make_heap_entry(index))
    return allocated
