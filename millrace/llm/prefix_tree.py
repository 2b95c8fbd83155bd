"""A trie whose nodes are numbers: what words share at their start is worked out once, in little memory."""

from __future__ import annotations

# Letters of a word that get nodes.  Longer beginnings are hardly ever shared, so what follows isn't kept.
SHARED_LETTERS = 100


class PrefixTree:
    """One value per known prefix; the empty prefix has that of the root."""

    def __init__(self, root):
        self.values = [root]
        # A node's child is found under the node's number and the next character.
        self.children: dict[int, int] = {}

    def __len__(self) -> int:
        return len(self.values)

    def follow(self, word: str) -> tuple[list, int]:
        """The values of the word's known prefixes, from the empty one on, and the last node."""
        node, found = 0, [self.values[0]]
        for character in word:
            child = self.children.get(node << 21 | ord(character))
            if child is None:
                break
            node = child
            found.append(self.values[node])
        return found, node

    def add(self, node: int, length: int, character: str, value) -> int:
        """Keep the value of a prefix of ``length`` characters below the node of the one before it; returns its node."""
        if length > SHARED_LETTERS:
            return node
        child = self.children[node << 21 | ord(character)] = len(self.values)
        self.values.append(value)
        return child
