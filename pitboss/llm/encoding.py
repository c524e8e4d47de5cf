"""Token ids of many texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import hashlib
import os
import re
import struct
from string import ascii_letters

from pyspark import Broadcast
from pyspark.sql import SparkSession

from pitboss.llm.batches import Memo, kept

WHITE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
CLOSING = ".,;:!?%$#&*|"
MEMO_SIZE = 700_000

# Byte-level vocabularies write printable bytes as themselves and the others, in order, as
# the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_ALPHABET = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}


class Encoder(dict):
    """Ids of texts by a vocabulary of the ``tokenizers`` library, without special tokens.

    The split patterns of byte-level vocabularies never join what stands before a space
    with what follows, unless white space stands on both sides, nor a letter or digit
    with the punctuation after it.  A text is therefore cut at its spaces, and as a
    dictionary the encoder remembers the ids of words, each with a space before it, up
    to a fixed number.  Texts with white space before a space are encoded whole.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        self.model = self.tokenizer.model
        self.run = re.compile(WHITE + " ")
        # How a word of letters reaches the model: normalised, in the byte alphabet, with
        # what the split leaves of a space before it.
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.lower = self.normalize(ascii_letters) == ascii_letters.lower()
        if not self.lower and self.normalize(ascii_letters) != ascii_letters:
            raise ValueError("vocabularies whose normaliser changes letters other than to lower case are not supported")
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.closing = Memo(self.whole)

    def whole(self, text: str) -> bytes:
        """Ids of a text, little-endian unsigned 32-bit integers, without the memory."""
        return struct.pack(f"<{len(ids := self.tokenizer.encode(text, add_special_tokens=False).ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(CLOSING)
        if not stem.isalpha():
            ids = self.whole(f" {word}")
        elif stem != word:
            ids = self[stem] + self.closing[word[len(stem) :]]
        else:
            ids = self.of_letters(word)
        if len(self) < MEMO_SIZE:
            self[word] = ids
        return ids

    def of_letters(self, word: str) -> bytes:
        """Ids of a word of letters alone with a space before it, straight from the model."""
        if not word.isascii():
            word = self.normalize(word).encode().decode("latin-1").translate(BYTE_ALPHABET)
        elif self.lower:
            word = word.lower()
        tokens = self.model.tokenize(self.space + word)
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.run.search(text):
            return self.whole(text)
        first, *words = text.split(" ")
        return (self.whole(first) if first else b"") + b"".join(map(self.__getitem__, words))


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file (a few MB) on the driver and send it to the workers."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    return spark.sparkContext.broadcast((hashlib.sha256(text.encode()).hexdigest(), text))


def encoder(shared: Broadcast) -> Encoder:
    """This worker's encoder of a shared vocabulary, kept until the worker turns to another operator."""
    key, text = shared.value
    if key not in kept:
        kept[key] = Encoder(text)
    return kept[key]
