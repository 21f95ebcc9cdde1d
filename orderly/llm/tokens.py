"""Token ids of whole texts from a ``tokenizers`` file, as bytes of little-endian 32-bit integers.

A byte-level BPE never joins what stands before a white-space run with the run itself,
so a text can be encoded piece by piece, each piece being a white-space run with the word
after it.  Words repeat a lot, and each distinct piece is encoded once per Python worker.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

PIECE = re.compile(r"\s*\S+|\s+")
#: White space on which Python and the tokenizer's own pattern may differ; such texts are encoded in one go.
UNUSUAL_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")
#: A word with punctuation behind it: the tokenizer always cuts between the two.
TAIL = re.compile(r"(.*[^\W_])([!-/:-@\[-`{-~]+)", re.DOTALL)
#: Distinct pieces remembered per worker before it starts afresh, and the longest piece worth remembering.
REMEMBERED, LONGEST = 500_000, 64


def default_tokenizer() -> str:
    """The byte-level BPE file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the rest from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return {b: chr(b if b in plain else next(rest)) for b in range(256)}


LETTERS = byte_letters()


class Encoder(dict):
    """Piece -> bytes of its ids; calling it encodes a text.

    The name of a special token in a text gives that token, or is ordinary text if ``plain``.
    """

    def __init__(self, path: str, plain: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        names = [] if plain else [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Texts that are encoded in one go.
        self.whole = re.compile("|".join([UNUSUAL_SPACE.pattern, *names]))
        self.merge = self.tokenizer.model.tokenize
        self.by_piece = str(self.tokenizer.pre_tokenizer).startswith("ByteLevel") and self.tokenizer.normalizer is None

    def ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        if piece.removeprefix(" ").isalpha():  # a single word, which needs only the model's merges
            word = piece.encode().decode("latin-1").translate(LETTERS)
            ids = array("I", [t.id for t in self.merge(word)]).tobytes()
        elif cut := TAIL.fullmatch(piece):
            ids = self[cut[1]] + self[cut[2]]
        else:
            ids = self.ids(piece)
        if len(piece) <= LONGEST:
            self[piece] = ids
        return ids

    def __call__(self, text: str) -> bytes:
        if not self.by_piece or self.whole.search(text):
            return self.ids(text)
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, PIECE.findall(text)))


@lru_cache(maxsize=2)
def encoder(path: str, plain: bool = False) -> Encoder:
    """The worker's encoder for a tokenizer file, loaded once."""
    return Encoder(path, plain)
