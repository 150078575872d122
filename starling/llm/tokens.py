"""Token IDs of whole texts from a ``tokenizers`` file, fast on natural text.

A byte-level tokenizer never merges across the start of a word, so a text can be cut
before every space that a non-space follows, and before a single line feed between
non-spaces.  The words between the cuts recur, so each worker keeps the IDs of those it
has met and the library encodes only new ones.  Other tokenizers get whole texts.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

#: Marks the end of each document.
END = (0).to_bytes(4, "little")
#: A worker keeps the words of the last so many characters of new ones, and as many from before.
KEPT_CHARS = 9_000_000

_SPACES = re.compile(r"\s\s|\s\Z")
_WORD_START = re.compile(r"(?= \S)|(?<=\S)(?=\n\S)")
#: Marks that are encoded by themselves after a letter.
MARKS = ",.!?;:"
#: New words that the library gets as one text.
JOINED_WORDS = 200


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Recent:
    """What a worker knows about texts it has met, by text.

    Texts that were not met again while ``most`` characters of others came are forgotten.
    """

    def __init__(self, most: int):
        self.most, self.chars = most, 0
        self.known: dict = {}
        self.earlier: dict = {}

    def missing(self, texts: Iterable[str]) -> list[str]:
        """The texts to be added to ``known``, which holds all the others now."""
        if self.chars > self.most:
            self.earlier, self.known, self.chars = self.known, {}, 0
        new = {t for t in texts if t not in self.known}
        again = [t for t in new if t in self.earlier]
        self.known.update((t, self.earlier.pop(t)) for t in again)
        self.chars += sum(map(len, new))
        return list(new.difference(again))


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit IDs, as the library does with the file's own settings."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.library = Tokenizer.from_file(path)
        self.recent = Recent(KEPT_CHARS)
        pre = self.library.pre_tokenizer
        self.parts_words = isinstance(pre, ByteLevel) and pre.use_regex and self.library.normalizer is None
        vocabulary = self.library.get_vocab()
        self.starts = bytearray(max(vocabulary.values()) + 1)  # by ID: 1 if the token starts with a space or line feed
        for token, n in vocabulary.items():
            self.starts[n] = token.startswith(("\u0120", "\u010a"))
        letters = [c for c in map(chr, range(0x250)) if c.isalpha()]
        self.marks = {letter + mark: ids for mark, ids in zip(MARKS, self.ids(list(MARKS)), strict=True) for letter in letters}

    def ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def word_ids(self, words: list[str]) -> Iterator[bytes]:
        """The IDs of each word; each starts with its only space or line feed.

        Many words are encoded as one text, which is cut again at the tokens that start so.
        """
        groups = list(itertools.batched(words, JOINED_WORDS))
        joined = self.library.encode_batch_fast(["".join(group) for group in groups], add_special_tokens=False)
        for group, found in zip(groups, joined, strict=True):
            ids = found.ids
            starts = [4 * n for n in itertools.compress(itertools.count(), map(self.starts.__getitem__, ids))]
            if len(starts) == len(group):
                data = array("I", ids).tobytes()
                yield from (data[a:b] for a, b in itertools.pairwise((*starts, len(data))))
            else:
                yield from self.ids(list(group))

    def learn(self, new: list[str]) -> None:
        """Add the IDs of new words, written without their first space, to the known ones."""
        known, single, others = self.recent.known, [], []
        for word in new:
            mark = self.marks.get(word[-2:])
            stem = known.get(word[:-1]) if mark else None
            if stem is not None:
                known[word] = stem + mark
            elif " " in word or "\n" in word[1:]:
                others.append(word)
            else:
                single.append(word)
        for words, encode in ((single, self.word_ids), (others, self.ids)):
            known.update(zip(words, encode([w if w[0] == "\n" else f" {w}" for w in words]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The IDs of each whole text, without an end mark."""
        if not self.parts_words:
            return self.ids(texts)
        words = [
            [w.removeprefix(" ") if n else w for n, w in enumerate(_WORD_START.split(t))] if _SPACES.search(t)
            else t.replace("\n", " \n").split(" ") for t in texts
        ]
        firsts = self.ids([w.pop(0) for w in words])
        self.learn(self.recent.missing(itertools.chain.from_iterable(words)))
        known = self.recent.known
        return [first + b"".join(map(known.__getitem__, one)) for first, one in zip(firsts, words, strict=True)]


@functools.cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


def encode_documents(texts: Iterable[str | None], path: str) -> Iterator[bytes]:
    """The IDs of each text (NULL: none) followed by the end mark."""
    for some in itertools.batched(texts, 200):
        for ids in encoder(path).encode([t or "" for t in some]):
            yield ids + END
