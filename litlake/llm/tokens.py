"""Token ids of texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from struct import Struct

DEFAULT_FILE = "byte_bpe_50k.json"
KNOWN_BYTES = 250_000_000
LONG_WORD = 64

# White space and what follows it up to the next white space; the separators U+001C to U+001F count as text.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


def default_tokenizer() -> str:
    """The path of the 50,000-entry byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class _Words(dict):
    """Packed ids by word; a word that is missing is encoded and, unless it is long, remembered.

    ``held`` is about the memory that the words take up.
    """

    def __init__(self, tokenizer):
        super().__init__()
        from tokenizers import pre_tokenizers

        self.tokenizer, self.split, self.held = tokenizer, tokenizer.model.tokenize, 0
        self.packers = [Struct(f"<{n}I").pack for n in range(64)]
        # The model knows bytes by stand-in characters; a text with every byte of UTF-8 shows which.
        every = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 0x40), *range(0xE000, 0x110000, 0x1000)]))
        shown = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(every)
        self.stand_in = dict(zip(every.encode(), "".join(part for part, _ in shown)))

    def __missing__(self, word: str) -> bytes:
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            # Letters alone are one unit, which the model can take directly.
            ids = [token.id for token in self.split(word.encode().decode("latin-1").translate(self.stand_in))]
        elif word[-1] in ".,;:!?" and word[1:-1].isalpha() and (word[0] == " " or word[0].isalpha()):
            return self.keep(word, self[word[:-1]] + self[word[-1]])
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return self.keep(word, self.packers[len(ids)](*ids) if len(ids) < 64 else Struct(f"<{len(ids)}I").pack(*ids))

    def keep(self, word: str, ids: bytes) -> bytes:
        if len(word) <= LONG_WORD:
            self[word] = ids
            self.held += len(ids) + 2 * len(word) + 200
        return ids

    def clear(self) -> None:
        super().clear()
        self.held = 0


class Encoder:
    """Encodes texts to ids, packed as unsigned little-endian 32-bit numbers.

    A byte-level tokenizer never forms a token across the start of white
    space, so each word is encoded once, with the white space before it, and
    remembered.  The memory is bounded: beyond ``KNOWN_BYTES`` it is
    emptied before the next texts.  Texts that hold a special token's string,
    which the library turns into that token, and other kinds of tokenizer are
    encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        split = json.loads(self.tokenizer.to_str()).get("pre_tokenizer") or {}
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
        self.known = _Words(self.tokenizer)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text."""
        if not self.by_word:
            return self.whole(texts)
        if self.known.held > KNOWN_BYTES:
            self.known.clear()
        look_up, special = self.known.__getitem__, self.special
        return [self.whole([text])[0] if any(s in text for s in special) else b"".join(map(look_up, _PIECE.findall(text)))
                for text in texts]

    def whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [Struct(f"<{len(x.ids)}I").pack(*x.ids) for x in found]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    return Encoder(path)
