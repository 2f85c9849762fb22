"""The normaliser of a SentencePiece model: the first transducer of the cascade, from a text to its normal form.

It has one path for each input, of weight zero. So composing it with an input gives a single string, with which the
pieces are composed next.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermart.llm.batches import to_offsets_and_bytes, from_offsets_and_bytes, offsets
from ordermart.llm.piece_model import SPACE_MARK, PieceModel

# A character map's output table holds the 256 single bytes, then the empty string, then the rule replacements.
NO_OUTPUT = 256
FIRST_REPLACEMENT = 257


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping matches selected by a left-to-right scan. ``starts`` must be sorted."""
    selected = np.append(starts >= np.maximum.accumulate(np.append(0, ends))[:-1], True)
    next_match = np.searchsorted(starts, ends)
    frontier = np.flatnonzero(selected[:-1])
    while len(frontier):
        frontier = next_match[frontier][~selected[next_match[frontier]]]
        selected[frontier] = True
    return selected[:-1]


class CharacterMap:
    """A byte-level transducer that applies rewrite rules such as NFKC using leftmost-longest matching.

    The rules are serialised as a byte length, a double-array trie of that length, and null-terminated replacements.
    In the trie, the arc for a byte is the 32-bit unit at index ``state ^ byte``.
    """

    def __init__(self, serialised: bytes):
        trie_size = int.from_bytes(serialised[:4], "little")
        units = np.frombuffer(serialised, "<u4", trie_size // 4, offset=4)
        replacements = serialised[4 + trie_size :].split(b"\0")
        # A unit encodes either an arc (label, end-of-rule flag and target offset) or the offset of a replacement.
        self.labels = units & 0x800000FF
        self.ends_rule = (units & 0x100) > 0
        self.targets = np.arange(len(units), dtype=np.uint32) ^ (
            units >> 10 << ((units & 0x200) >> 6)
        )
        replacement_offsets = offsets(
            [len(replacement) + 1 for replacement in replacements]
        )
        self.rule_outputs = FIRST_REPLACEMENT + np.searchsorted(
            replacement_offsets, units & 0x7FFFFFFF
        ).astype(np.int32)
        self.outputs = pa.array(
            [*(bytes([byte]) for byte in range(256)), b"", *replacements]
        )

    def _longest_rules(
        self, content: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and output of the longest rule starting at each byte, or 0 and the byte if none matches."""
        lengths = np.zeros(len(content), np.int32)
        outputs = content.astype(np.int32)
        within_text = np.ones(len(content) + 1, bool)
        within_text[text_offsets] = False
        start = np.arange(len(content), dtype=np.int32)
        state = self.targets[0]
        depth = 0
        while len(start):
            byte, depth = content[start + depth], depth + 1
            arc = state ^ byte
            has_arc = self.labels[arc] == byte
            start, arc = start[has_arc], arc[has_arc]
            state = self.targets[arc]
            is_final = self.ends_rule[arc]
            has_next = within_text[start + depth]
            lengths[start[is_final]], outputs[start[is_final]] = (
                depth,
                self.rule_outputs[state[is_final]],
            )
            start, state = start[has_next], state[has_next]
        return lengths, outputs

    def rewrite(self, texts: pa.Array) -> pa.Array:
        text_offsets, content = to_offsets_and_bytes(texts)
        lengths, outputs = self._longest_rules(content, text_offsets)
        match_starts = np.flatnonzero(lengths)
        match_starts = match_starts[
            _select_leftmost_matches(match_starts, match_starts + lengths[match_starts])
        ]
        for step in range(1, lengths.max(initial=0)):
            match_starts = match_starts[lengths[match_starts] > step]
            outputs[match_starts + step] = NO_OUTPUT
        output_offsets, output_bytes = to_offsets_and_bytes(self.outputs.take(outputs))
        return from_offsets_and_bytes(
            output_bytes, output_offsets[text_offsets], pa.string()
        )


class Normaliser:
    """Applies the character map, removes extra spaces and prepends a space, each only if enabled in the model."""

    def __init__(self, model: PieceModel):
        self.character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self.squeezes_spaces = model.squeezes_spaces
        self.prefix = " " if model.adds_prefix else ""

    def apply(self, texts: pa.Array) -> pa.Array:
        """Normalise each text, leaving spaces unescaped. Null or empty texts become empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        prefixes = pc.if_else(pc.equal(texts, ""), "", self.prefix)
        if self.character_map:
            texts = self.character_map.rewrite(texts)
        if not self.squeezes_spaces:
            return pc.binary_join_element_wise(prefixes, texts, "")
        collapsed = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), " {2,}", " ")
        return pc.utf8_rtrim(
            pc.binary_join_element_wise(prefixes, collapsed, ""), " " + SPACE_MARK
        )
