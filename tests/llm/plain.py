"""Naive reference implementations used to verify the operators."""

import re

from xxhash import xxh64_intdigest


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint one bit at a time."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the lowest ID in its connected component, using all-pairs Hamming distance."""
    component_ids = {}
    for root_id in sorted(fingerprints):
        frontier = [root_id] * (root_id not in component_ids)
        while frontier:
            current = fingerprints[frontier.pop()]
            for other_id, other in fingerprints.items():
                if (
                    other_id not in component_ids
                    and ((current ^ other) % 2**64).bit_count() <= max_distance
                ):
                    component_ids[other_id] = root_id
                    frontier.append(other_id)
    return component_ids
