"""BagMinHash: signatures whose equal components estimate the weighted Jaccard similarity.

A bag gives each element a weight, here its count.  Every element owns Poisson
processes over the range of weights, one for each of the intervals (0, 1], (1, 2],
(2, 4], (4, 8], ...  A point of an interval gets a level inside it, halving the
interval again and again, and belongs to the bag when the element's count reaches
that level.  Each point also picks a component of the signature, and each component
keeps its earliest point.  Two bags share the points below their common weights,
so a component is equal with the probability sum(min) / sum(max).

Points come in order of time, so an element stops as soon as it passes the time at
which all components are expected to be taken.
"""

from __future__ import annotations

import numpy as np

from spectraframe.llm.shingles import mix

SLACK = 5.0  # a signature is left incomplete with a probability of about exp(-SLACK)


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(
    bag: np.ndarray, element: np.ndarray, count: np.ndarray, bags: int, components: int, slack: float = SLACK
) -> np.ndarray:
    """Signatures of ``bags`` bags as a (bags, components) array of point numbers.

    Element ``element[i]`` (a 64-bit hash) is in bag ``bag[i]`` ``count[i]`` times; a
    pair of bag and element may appear once.  Empty bags get zeros.
    """
    result = np.zeros(bags * components, np.uint64)
    total = np.bincount(bag, count, bags)
    limit = components * (np.log(components) + slack) / np.maximum(total, 1)
    # One process for each element and interval that the count reaches into.
    reach = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 1))), 0).astype(np.int64) + 1
    owner = np.repeat(np.arange(len(bag)), reach)
    interval = np.arange(len(owner)) - np.repeat(np.cumsum(reach) - reach, reach)
    low = np.where(interval > 0, 2.0 ** (interval - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed = mix(element[owner] + interval.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    home, most, until = bag[owner], count[owner], limit[bag[owner]]
    time, step = np.zeros(len(owner)), np.zeros(len(owner), np.uint64)
    best = np.full(bags * components, np.inf)
    kept_slot, kept_time, kept_point = [], [], []
    active = np.arange(len(owner))
    while len(active):
        # Elements of small bags need many points: draw about half of what is left at once.
        draws = np.maximum(1, np.ceil((until[active] - time[active]) * width[active] / 2)).astype(np.int64)
        of = np.repeat(np.arange(len(active)), draws)
        first = np.cumsum(draws) - draws
        number = step[active][of] + (np.arange(len(of)) - first[of]).astype(np.uint64)
        point = mix(seed[active][of] + number * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(_uniform(point)) / width[active][of]
        sums = np.cumsum(gaps)
        at = time[active][of] + sums - (sums[first] - gaps[first])[of]
        where = mix(point ^ np.uint64(0xA0761D6478BD642F))
        process = active[of]
        level = low[process] + 1 + np.floor((where >> np.uint64(32)).astype(np.float64) * 2.0**-32 * width[process])
        good = (at <= until[process]) & (level <= most[process])
        slot = home[process] * components + ((where & np.uint64(0xFFFFFFFF)) % np.uint64(components)).astype(np.int64)
        slot, at_good, point = slot[good], at[good], point[good]
        np.minimum.at(best, slot, at_good)
        won = best[slot] == at_good
        kept_slot.append(slot[won]), kept_time.append(at_good[won]), kept_point.append(point[won])
        time[active] = at[first + draws - 1]
        step[active] += draws.astype(np.uint64)
        active = active[time[active] <= until[active]]
    if kept_slot:
        slot, at, point = map(np.concatenate, (kept_slot, kept_time, kept_point))
        won = best[slot] == at
        result[slot[won]] = point[won] | np.uint64(1)
    result = result.reshape(bags, components)
    open_bags = (total > 0) & np.isinf(best.reshape(bags, components)).any(axis=1)
    if open_bags.any():  # start these again with more time
        again, number = open_bags[bag], np.cumsum(open_bags) - 1
        result[open_bags] = signatures(
            number[bag[again]], element[again], count[again], int(open_bags.sum()), components, slack * 2
        )
    return result
