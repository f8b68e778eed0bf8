"""In-memory reference implementation of the Merkle manifest, built level by level without the library under test."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and the inclusion proof for each leaf."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)]
    root, parent_proofs = tree([digest(*group) for group in groups], fan_out)
    steps = (
        (i, group[:i] + group[i + 1 :], proof)
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    )
    return root, [
        [{"place": position, "siblings": siblings}, *proof]
        for position, siblings, proof in steps
    ]


def reference_proofs(rows: list[tuple], fan_out: int = 16) -> list[tuple]:
    """Return ``(id, leaf, subroot, root, proof)`` for each ``(id, source, ...)`` row."""
    rows_by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf(row))):
        rows_by_source[row[1]].append(row)
    groups = [
        rows_by_source[name]
        for name in sorted(
            rows_by_source, key=lambda name: (name is not None, (name or "").encode())
        )
    ]
    subtrees = [tree(list(map(leaf, group)), fan_out) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], fan_out)
    return [
        (row[0], leaf(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def fold(node: str, proof: list[dict]) -> str:
    for step in proof:
        node = digest(
            *step["siblings"][: step["place"]], node, *step["siblings"][step["place"] :]
        )
    return node
