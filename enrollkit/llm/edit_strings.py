"""Strings of edit letters that share their beginnings."""

from __future__ import annotations

from array import array

BASE, PRIME = 1_000_003, (1 << 61) - 1


class EditStrings:
    """A growing set of strings; string k is string ``parent[k]`` and one more letter, 0 is empty.

    Each string also knows the rolling hash of its letters and one ancestor further
    back, chosen so that binary lifting needs a logarithmic number of steps and one
    number a string instead of a table. ``less`` finds where two strings part by
    comparing hashes of ever closer ancestors, and checks the letters that equal
    hashes promise to be equal, up to the ancestor that both strings share.
    """

    def __init__(self):
        self.parent, self.far, self.depth, self.hash = array("q", [0]), array("q", [0]), array("q", [0]), array("q", [0])
        self.letter = bytearray(b"\0")

    def extend(self, string: int, letters: str) -> int:
        """The string followed by ``letters``."""
        for letter in letters.encode():
            far = self.far[string]
            alike = self.depth[string] - self.depth[far] == self.depth[far] - self.depth[self.far[far]]
            self.far.append(self.far[far] if alike and string else string)
            self.parent.append(string)
            self.depth.append(self.depth[string] + 1)
            self.hash.append((self.hash[string] * BASE + letter) % PRIME)
            self.letter.append(letter)
            string = len(self.parent) - 1
        return string

    def beginning(self, string: int, length: int) -> int:
        """The first ``length`` letters of the string."""
        while self.depth[string] > length:
            far = self.far[string]
            string = far if self.depth[far] >= length else self.parent[string]
        return string

    def less(self, x: int, y: int) -> bool:
        """Whether string x comes before string y; a beginning comes before what it begins."""
        parent, far, hashes, letter = self.parent, self.far, self.hash, self.letter
        length = min(self.depth[x], self.depth[y])
        a, b = self.beginning(x, length), self.beginning(y, length)
        parted = None
        if hashes[a] != hashes[b]:
            while hashes[parent[a]] != hashes[parent[b]]:
                step = far if hashes[far[a]] != hashes[far[b]] else parent
                a, b = step[a], step[b]
            parted = letter[a], letter[b]
            a, b = parent[a], parent[b]
        while a != b:
            if letter[a] != letter[b]:
                parted = letter[a], letter[b]
            a, b = parent[a], parent[b]
        return parted[0] < parted[1] if parted else self.depth[x] < self.depth[y]

    def text(self, string: int) -> str:
        out = bytearray()
        while string:
            out.append(self.letter[string])
            string = self.parent[string]
        return out[::-1].decode()
