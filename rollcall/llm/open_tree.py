"""A hash tree that grows by appending, with a witness for every node in it."""

from __future__ import annotations

import hashlib

FANOUT = 16


def joint_digest(digests: str) -> str:
    """The digest of digests written one after the other, as lower-case hex."""
    return hashlib.sha256(digests.encode()).hexdigest()


class Subtree:
    """A complete part of the tree, with what its own run has shown so far.

    ``left`` and ``right`` are the siblings on each side. They belong to the
    witness of everything below, which goes on with ``parent``.
    """

    __slots__ = ("digest", "left", "right", "parent")

    def __init__(self, digest: str, left: str):
        self.digest, self.left, self.right, self.parent = digest, left, "", None

    def witness(self) -> list[tuple[str, str]]:
        """The siblings of each level up to the root, which has none."""
        out, node = [], self
        while node.parent:
            out.append((node.left, node.right))
            node = node.parent
        return out


class OpenTree:
    """Nodes are appended from left to right; every FANOUT siblings complete a parent.

    A node gets its earlier siblings at once. Each sibling completed later
    extends the witnesses of the subtrees still open beside it.
    """

    def __init__(self):
        self.runs: list[list[Subtree]] = [[]]
        self.size = 0

    def append(self, digest: str) -> Subtree:
        self.size += 1
        return self._add(0, digest)

    def _add(self, level: int, digest: str) -> Subtree:
        run = self.runs[level]
        node = Subtree(digest, "".join([n.digest for n in run]))
        for earlier in run:
            earlier.right += digest
        run.append(node)
        if len(run) == FANOUT:
            self._complete(level)
        return node

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        if level + 1 == len(self.runs):
            self.runs.append([])
        parent = self._add(level + 1, joint_digest("".join([n.digest for n in run])))
        for node in run:
            node.parent = parent

    def close(self, levels: int | None = None) -> Subtree:
        """Completes what is open and returns the root.

        The tree gets ``levels`` levels above its nodes, as a part of a larger
        tree; by default as many as it takes to have one node, perhaps none.
        """
        level, left = 0, self.size
        while left > 1 if levels is None else level < levels:
            if self.runs[level]:
                self._complete(level)
            level, left = level + 1, -(-left // FANOUT)
        return self.runs[level][0]
