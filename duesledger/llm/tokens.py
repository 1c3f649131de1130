"""Token ids of whole texts, by a given tokenizer file.

Both encoders give the ids that the ``tokenizers`` library gives for the file, in
a fraction of the time: they apply the file's vocabulary with ``tiktoken``, and
where case and white space don't matter, to each distinct word once. Texts that
this can't do go to the library itself.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer, normalizers

#: Words that a worker remembers, about 150 bytes each.
REMEMBERED = 400_000
#: Words are looked up for texts of about this many characters at once.
GROUP = 8_000_000

#: Ends a word inside the encoders.
MARK = "\x01"

#: How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def token_bytes(spec: dict) -> dict[str, bytes]:
    """The bytes of each token of a byte-level file but the special ones. Files
    write a byte as its own character where that can be seen, and the others as
    the characters from 256 on. ``MARK`` stands for the end of a word."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in seen]
    byte_of = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    out = {}
    for token in spec["model"]["vocab"].keys() - special:
        word = token.removesuffix("</w>") if spec["model"].get("end_of_word_suffix") else token
        out[token] = bytes(byte_of[c] for c in word) + MARK.encode() * (word != token)
    return out


class WholeTexts:
    """Encodes single texts with the library, as the file says."""

    def __init__(self, spec: str):
        self.spec = spec
        self.special = [t["content"] for t in json.loads(spec)["added_tokens"]]

    def needed(self, text: str) -> bool:
        """Whether the text names a special token, which is one id."""
        return any(token in text for token in self.special)

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.spec)

    def encode(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


class ByteLevelEncoder:
    """For byte-level tokenizer files whose ids follow the order of merges."""

    def __init__(self, spec: str):
        content = json.loads(spec)
        self.whole = WholeTexts(spec)
        ranks = {data: content["model"]["vocab"][token] for token, data in token_bytes(content).items()}
        self.encoding = tiktoken.Encoding(
            "byte level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _encode(self, text: str) -> bytes:
        if self.whole.needed(text):
            return self.whole.encode(text)
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
        except ValueError:  # about a million blanks or line ends in a row exceed the pattern's stack
            return self.whole.encode(text)

    def encode_all(self, texts: Iterator[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; null
        is empty."""
        for text in texts:
            yield self._encode(text or "")


class WordEncoder:
    """For tokenizers that compose characters, drop case and white space and
    encode what is left word by word. The first steps are done here, on the
    whole text, so that words in upper and lower case are one."""

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        content = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(json.dumps(content | {"normalizer": None}))
        self.compose = normalizers.NFC()
        self.tokenizer.encode_special_tokens = True  # words that name one only in lower case are plain text
        self.whole = WholeTexts(spec)
        self.part = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.line_end = len(content["model"]["vocab"])
        ranks = {data: content["model"]["vocab"][token] for token, data in token_bytes(content).items()}
        ranks[b"\n"] = self.line_end
        self.encoding = tiktoken.Encoding(
            "words", pat_str=rf"[^\s{MARK}]+{MARK}|\n", mergeable_ranks=ranks, special_tokens={}
        )
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word. All words make one text, a line each. Words of
        letters alone are one part and need no search for parts."""
        whole = [w for w in words if w.isalpha()]
        other = [w for w in words if not w.isalpha()]
        text = "".join([f"{w}\n" for w in other])
        if MARK in text:
            found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return {w: np.array(f.ids, dtype="<u4").tobytes() for w, f in zip(words, found)}
        marked = "".join([f"{w}{MARK}\n" for w in whole]) + self.part.sub(rf"\g<0>{MARK}", text)
        ids = self.encoding.encode_to_numpy(marked, disallowed_special=()).astype("<u4")
        data, start, out = ids.tobytes(), 0, {}
        for word, end in zip(whole + other, (4 * np.flatnonzero(ids == self.line_end)).tolist()):
            out[word] = data[start:end]
            start = end + 4
        return out

    def _encode(self, texts: list[str]) -> list[bytes]:
        whole = {i: self.whole.encode(text) for i, text in enumerate(texts) if self.whole.needed(text)}
        split = []
        for i, text in enumerate(texts):
            if i in whole:
                split.append([])
                continue
            # Composed by the library, which leaves newer combining marks in place.
            composed = text if unicodedata.is_normalized("NFC", text) else self.compose.normalize_str(text)
            plain = composed.replace("Σ", "σ")  # sigma has no final form here
            split.append(plain.lower().replace("\n", " ").split(" "))
        distinct = set().union(*split)
        new = distinct - self.known.keys()
        here = self._encode_words(list(new))
        here.update((w, self.known[w]) for w in distinct - new)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
        if len(here) <= REMEMBERED:
            self.known.update(here)
        return [whole[i] if i in whole else b"".join(map(here.__getitem__, words)) for i, words in enumerate(split)]

    def encode_all(self, texts: Iterator[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers; null
        is empty."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > GROUP:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)


@lru_cache(maxsize=2)
def encoder(kind: type, spec: str):
    """The worker's encoder; it outlives a task, and so do the words it knows."""
    return kind(spec)
