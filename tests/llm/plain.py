"""Naive reference implementations of the operators, written for clarity over performance."""

import re
from collections.abc import Iterable
from itertools import combinations

import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    shingles = [
        " ".join(tokens[start : start + shingle_size]).encode() for start in starts
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    is_set = [
        2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if is_set[bit])


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def hamming_components(
    values: Iterable[int], max_distance: int
) -> dict[int, frozenset[int]]:
    components = {value: frozenset([value]) for value in values}
    for left, right in combinations(components, 2):
        if (
            hamming_distance(left, right) <= max_distance
            and right not in components[left]
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def passes_luhn(digits: str) -> bool:
    terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0


def find_base_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(get_digits(match)) <= 19
            and passes_luhn(get_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def count_phrases(text: bytes, reference: bytes) -> int:
    phrase_count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


def sainte_lague(votes: dict[str, float], total_seats: int) -> dict[str, int]:
    seats = dict.fromkeys(sorted(votes), 0)
    for _ in range(total_seats):
        seats[max(seats, key=lambda party: votes[party] / (2 * seats[party] + 1))] += 1
    return seats


def capped_targets(
    sizes: dict, weights: dict, budget_ratio: float, max_repeats: int
) -> dict:
    capped = {}
    while True:
        remaining = budget_ratio * sum(sizes.values()) - sum(capped.values())
        uncapped = {source: weights[source] for source in sizes.keys() - capped.keys()}
        targets = {
            source: remaining * uncapped[source] / sum(uncapped.values())
            for source in uncapped
        }
        over_cap = [
            source
            for source in targets
            if targets[source] > max_repeats * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: max_repeats * sizes[source] for source in over_cap}


def top_products(rows: list[tuple[int, list[int]]], every: int, k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in (row for row in rows if row[0] % every == 0):
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        neighbors += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked
        ]
    return sorted(neighbors)
