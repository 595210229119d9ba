"""Bin packing for a bounded group of lengths: best-fit decreasing followed by swap-based local search."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations_with_replacement

_MAX_DONORS = 16
_MAX_RESTARTS = 12


class Bin:
    """A bin of item lengths, with an index of the totals that one or two of its items can add up to."""

    def __init__(self, lengths: list[int]) -> None:
        self.lengths = lengths
        self.exchange((), ())

    def exchange(self, to_remove: tuple[int, ...], to_add: tuple[int, ...]) -> None:
        for length in to_remove:
            self.lengths.remove(length)
        self.lengths.extend(to_add)
        self.fill = sum(self.lengths)
        distinct_lengths = sorted(set(self.lengths))
        pairs = (
            pair
            for pair in combinations_with_replacement(distinct_lengths, 2)
            if self._holds(*pair)
        )
        self.pairs = {sum(pair): pair for pair in pairs}
        self.offers = (
            self.pairs | {length: (length,) for length in distinct_lengths} | {0: ()}
        )
        # Bit n is set if n tokens can be removed as one item (single_mask) or as at most two items (offer_mask).
        self.single_mask = sum(1 << length for length in distinct_lengths)
        self.offer_mask = sum(1 << total for total in self.offers)

    def _holds(self, first: int, second: int) -> bool:
        return first != second or self.lengths.count(first) > 1


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(bins_by_free_space, (length, 0))
        free_space, bin_index = (
            bins_by_free_space.pop(pos)
            if pos < len(bins_by_free_space)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(length)
        insort(bins_by_free_space, (free_space - length, bin_index))
    return bins


def improve_packing(packing: list[list[int]], capacity: int) -> list[list[int]]:
    """Exchange items between underfull bins to increase the sum of squared fills. Return the fullest bins first.

    Each underfull bin is paired with each of the emptiest bins, concentrating free space in those until
    they can be dropped. If the search stalls with at least one bin's worth of free space, it swaps single
    items in underfull bins for pairs of equal total length in full bins to enable new moves, then restarts.
    """
    full_bins = [list(lengths) for lengths in packing if sum(lengths) == capacity]
    open_bins = [Bin(list(lengths)) for lengths in packing if sum(lengths) < capacity]
    for _ in range(_MAX_RESTARTS):
        while _run_exchange_pass(open_bins, capacity):
            full_bins += [bin_.lengths for bin_ in open_bins if bin_.fill == capacity]
            open_bins = [bin_ for bin_ in open_bins if 0 < bin_.fill < capacity]
        if sum(
            capacity - bin_.fill for bin_ in open_bins
        ) < capacity or not _perturb_bins(open_bins, full_bins):
            break
    return full_bins + [bin_.lengths for bin_ in open_bins]


def _run_exchange_pass(open_bins: list[Bin], capacity: int) -> bool:
    open_bins.sort(key=lambda bin_: -bin_.fill)
    improved = False
    for donor in reversed(open_bins[-_MAX_DONORS:]):
        for receiver in open_bins:
            while receiver is not donor and _apply_best_exchange(
                receiver, donor, capacity
            ):
                improved = True
    return improved


def _perturb_bins(open_bins: list[Bin], full_bins: list[list[int]]) -> bool:
    """Apply two-for-one swaps that preserve every bin's fill. Return whether any swap was made."""
    bins_by_pair_sum = defaultdict(list)
    swapped = False
    for full_bin in map(Bin, full_bins):
        for pair_sum in full_bin.pairs:
            bins_by_pair_sum[pair_sum].append(full_bin)
    for open_bin in reversed(open_bins):
        for length in list(open_bin.lengths):
            while bins_by_pair_sum[length]:
                if pair := (full_bin := bins_by_pair_sum[length].pop()).pairs.get(
                    length
                ):
                    full_bin.exchange(pair, (length,))
                    open_bin.exchange((length,), pair)
                    swapped = True
                    break
    return swapped


def _apply_best_exchange(receiver: Bin, donor: Bin, capacity: int) -> bool:
    """Apply the exchange that fills ``receiver`` most, if it increases the sum of squared fills.

    Considers moves, one-for-one swaps and two-for-one swaps.
    """
    capacity_mask = (2 << capacity - receiver.fill) - 1
    best_gain, outgoing_total = 0, 0
    for total, items in receiver.offers.items():
        gain_mask = (
            donor.single_mask if len(items) == 2 else donor.offer_mask
        ) >> total & capacity_mask
        if gain_mask >> best_gain > 1:
            best_gain = gain_mask.bit_length() - 1
            outgoing_total = total
    if not best_gain or receiver.fill + best_gain <= donor.fill:
        return False
    outgoing = receiver.offers[outgoing_total]
    incoming = donor.offers[outgoing_total + best_gain]
    receiver.exchange(outgoing, incoming)
    donor.exchange(incoming, outgoing)
    return True
