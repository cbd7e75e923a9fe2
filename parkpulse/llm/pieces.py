"""A subword vocabulary read as a scored piece lattice.

Any vocabulary file of the sentencepiece library serves: its pieces and their
stored scores define the lattice, and a segmentation's score is the sum of
its pieces' scores.  Characters without a piece of their own cost the lowest
score less ten and become byte pieces where the vocabulary has them.

No piece reaches over the start of a word or a line break, so a text falls
into segments that can be solved one by one, and equal segments only once.
"""

from __future__ import annotations

from functools import cached_property, lru_cache

import ahocorasick
import sentencepiece

SPACE = "▁"  # stands for a space inside pieces
UNKNOWN_COST = 10.0
UNUSED = -1e8  # longer pieces scored below this exist only for merging and never win


class Pieces:
    """Pieces of one vocabulary, and the matches of all of them in a segment."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.processor.get_piece_size()
        self.bytes_at: dict[int, int] = {}
        self.matcher = ahocorasick.Automaton()
        lowest = 0.0
        crossing, last_resort = [], []
        self.single: set[str] = set()  # characters that are pieces themselves
        for i in range(self.size):
            piece, score = self.processor.id_to_piece(i), self.processor.get_score(i)
            if self.processor.is_byte(i):
                self.bytes_at[int(piece[1:-1], 16)] = i
            elif self.processor.is_control(i) or self.processor.is_unknown(i):
                continue
            elif score > UNUSED:
                self.matcher.add_word(piece, (len(piece), i, score))
                lowest = min(lowest, score)
                if len(piece) == 1:
                    self.single.add(piece)
                if SPACE in piece[1:] or "\n" in piece:
                    crossing.append(piece)
            elif len(piece) == 1:
                last_resort.append((piece, i))
        self.unknown_score = lowest - UNKNOWN_COST
        for piece, i in last_resort:  # still better than bytes
            self.matcher.add_word(piece, (1, i, self.unknown_score))
            self.single.add(piece)
        if crossing:
            raise ValueError(f"pieces that reach over a word start or line break: {crossing[:3]}")
        self.matcher.make_automaton()

    def segments(self, text: str) -> list[str]:
        """The text cut before every word and around every line break; empty strings mean nothing."""
        if not text:
            return []
        return (SPACE + text.replace(SPACE, " ").replace(" ", " " + SPACE).replace("\n", " \n ")).split(" ")

    def unknown(self, char: str) -> list[int]:
        """Ids that stand for a character without a piece."""
        if not self.bytes_at:
            return [self.processor.unk_id()]
        return [self.bytes_at[b] for b in char.encode("utf-8", "replace")]

    @cached_property
    def spelled(self) -> list[bytes]:
        """The bytes that each id stands for."""
        as_byte = {i: bytes([b]) for b, i in self.bytes_at.items()}
        special = {i for i in range(self.size) if self.processor.is_control(i)}
        return [as_byte.get(i) or (b"" if i in special else
                                   self.processor.id_to_piece(i).replace(SPACE, " ").encode())
                for i in range(self.size)]


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    """The parsed vocabulary, once for each Python process."""
    return Pieces(model)
