"""Token ids of whole texts by a ready-made ``tokenizers`` file.

Where a tokenizer drops white space and never lets a token cross it, a text's ids are those of its
words in a row. Words repeat far more often than texts: each task looks words up in a table of
those it has met and asks the library for new ones only. A tokenizer that works otherwise is
recognised by a probe text and encodes whole texts.
"""

from __future__ import annotations

import itertools
import os
import re
import struct

from fleetlens.llm.storage import kept_by_worker

ID_BYTES = 4
PROBE = "It's  Émile's 2nd\tTEST, (well-known): 12,5 % of x_y...\n\n  ﬁne 漢字 😀 \"quoted\"; O'Neil's don'T "
#: Longer words are not remembered: in languages without spaces they are whole lines that never come again.
LONGEST_REMEMBERED = 64
#: Bytes that a word in the table takes with its ids, on average.
ENTRY_BYTES = 250
#: Latin letters and the marks behind them, which never share a token. The apostrophe is not among
#: the marks, as it can begin a token with letters, nor is the one letter that has two in lower case.
PLAIN_WORD = re.compile(r"""([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,;:!?"()%&$*#]*)""")


def byte_signs() -> dict[int, int]:
    """The sign that stands for each byte in a byte-level vocabulary: itself if it can be printed, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {b: 256 + i for i, b in enumerate(others)}


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def oldest(table: dict[str, bytes], most: int) -> dict[str, bytes]:
    """The ``most`` entries of ``table`` that were added first."""
    return dict(itertools.islice(table.items(), most))


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, ended by ``end_id``.

    The table of words takes about ``remembered`` bytes at most. Beyond that, the words met first
    stay in one half of it: they are the frequent ones, while most others never come again.
    """

    def __init__(self, path: str, end_id: int, remembered: int = 64 << 20) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end = end_id.to_bytes(ID_BYTES, "little")
        self.remembered, self.size = remembered, 0
        self.model, self.signs = self.tokenizer.model, byte_signs()
        self.known: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes] = {"": b""}
        self.by_words = True
        self.by_words = self.encode(PROBE) == self.whole(PROBE)

    def whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids) + self.end

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; a null or empty one has the end id alone."""
        if not self.by_words:
            return self.whole(text or "")
        words = (text or "").replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words)) + self.end
        except KeyError:
            long = self.learn({w for w in words if w not in self.known}, words)
            ids = b"".join(map(self.known.__getitem__, words)) + self.end
            for word in long:
                del self.known[word]
            return ids

    def learn(self, new: set[str], words: list[str]) -> list[str]:
        """Encode the new ones among ``words``; return those that are too long to be remembered."""
        if self.size > self.remembered:
            half = self.remembered // ENTRY_BYTES // 2
            self.known, self.stems = oldest(self.known, half), oldest(self.stems, half)
            self.size = ENTRY_BYTES * len(self.known)
            new = {w for w in words if w not in self.known}
        whole = []
        for word in new:
            if plain := PLAIN_WORD.fullmatch(word):
                self.known[word] = self.letters(plain[1].lower()) + self.marks(plain[2])
            else:
                whole.append(word)
        for word, found in zip(whole, self.tokenizer.encode_batch_fast(whole, add_special_tokens=False), strict=True):
            self.known[word] = packed(found.ids)
        self.size += ENTRY_BYTES * len(new)
        return [word for word in new if len(word) > LONGEST_REMEMBERED]

    def letters(self, stem: str) -> bytes:
        """Lower-case letters go to the model as they are; all else takes the tokenizer's whole way."""
        if stem in self.stems:
            return self.stems[stem]
        signs = stem if stem.isascii() else stem.encode().decode("latin-1").translate(self.signs)
        ids = packed([token.id for token in self.model.tokenize(signs)])
        if len(stem) <= LONGEST_REMEMBERED:
            self.stems[stem] = ids
        return ids

    def marks(self, tail: str) -> bytes:
        if tail in self.stems:
            return self.stems[tail]
        ids = packed(self.tokenizer.encode(tail, add_special_tokens=False).ids)
        if len(tail) <= LONGEST_REMEMBERED:
            self.stems[tail] = ids
        return ids


@kept_by_worker
def word_encoder(path: str, end_id: int) -> WordEncoder:
    """One encoder for each Python worker, kept while its tasks encode texts."""
    return WordEncoder(path, end_id)


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    return tokenizer_file("word_bpe_49k.json")
