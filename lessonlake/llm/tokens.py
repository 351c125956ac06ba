"""Fast exact encoding of whole texts with a byte-level BPE tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Bytes of text to encode together: the more, the fewer words come up again, at some 20 bytes of memory for each byte.
SLICE_BYTES = 4_000_000
#: Distinct parts of words whose ids an encoder keeps (some 30 bytes each); beyond it, the most used ones stay.
MEMORY_WORDS = 300_000
BOUNDARY = re.compile(r" (?=\S)")
#: A space that is no such boundary.
BLANK = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
#: Words whose parts are plain to see: runs of Latin letters, of digits, of punctuation, and single line breaks.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
SIGNS = r"!-&(-/:-@\[-`{-~"
PLAIN = rf"^[ \n]?[{LETTERS}0-9{SIGNS}]+(?:\n[{LETTERS}0-9{SIGNS}]+)*$"
PARTS = rf" ?[{LETTERS}]+| ?[0-9]+| ?[{SIGNS}]+|\n"


def tokenizer_spec(path: str | None = None) -> str:
    """The tokenizer file as text, to be sent to tasks; ``path`` defaults to byte_bpe_50k.json in $TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text(encoding="utf-8")


def _join(values: np.ndarray, bounds: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches of ``values`` with the numbers ``which``, one after the other, and the bounds between them."""
    lengths = bounds[which + 1] - bounds[which]
    joined = np.concatenate([[0], np.cumsum(lengths)])
    at = np.repeat(bounds[which] - joined[:-1], lengths)
    at += np.arange(len(at))
    return values[at], joined


class Encoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, each distinct word once.

    A byte-level pre-tokenizer always starts a new part at the last space
    before a visible character, so a text may be cut there and the words
    encoded on their own. Arrow finds the distinct words of many texts and the
    distinct parts of these; the library encodes the parts not met before. A
    text that holds the string of a special token, which may have spaces around
    it, goes to the library as a whole.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = self.tokenizer.model.tokenize
        # The characters that stand for bytes: most for their own number, the others, in order, for the bytes left.
        shown = np.sort([ord(c) for c in ByteLevel.alphabet()])
        self.shown = np.arange(256, dtype="<u4")
        self.shown[np.setdiff1d(self.shown, shown)] = shown[shown > 255]
        self.parts, self.uses = pa.array([], pa.string()), np.zeros(0, np.int64)
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:MEMORY_WORDS * 3 // 4])
        self.parts, self.uses = self.parts.take(pa.array(kept)), self.uses[kept]
        self.ids, self.bounds = _join(self.ids, self.bounds, kept)

    def _learn(self, parts: pa.StringArray) -> None:
        """Note the ids of parts not met before."""
        _, at, data = parts.buffers()
        at = np.frombuffer(at, np.int32)[parts.offset:parts.offset + len(parts) + 1]
        shown = self.shown[np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]]].tobytes().decode("utf-32-le")
        at, merge, ids, ends = (at - at[0]).tolist(), self.merge, [], []
        for start, end in zip(at, at[1:], strict=False):
            ids += [t.id for t in merge(shown[start:end])]
            ends.append(len(ids))
        self.bounds = np.concatenate([self.bounds, len(self.ids) + np.array(ends, np.int64)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.int32)])

    def _numbers(self, parts: pa.StringArray) -> np.ndarray:
        """The number of each part among those known, which then include all of them."""
        if len(self.parts) > MEMORY_WORDS:
            self._forget()
        known, found = len(self.parts), pa.concat_arrays([self.parts, parts]).dictionary_encode()
        numbers = found.indices.to_numpy()[known:]
        if len(found.dictionary) > known:
            self._learn(found.dictionary.slice(known))
        uses = np.bincount(numbers, minlength=len(found.dictionary))
        uses[:known] += self.uses
        self.parts, self.uses = found.dictionary, uses
        return numbers

    def _words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words in some order, the bounds between the words there, and the place of each word in that order."""
        plain = pc.match_substring_regex(words, PLAIN)
        parts = pc.split_pattern(pc.replace_substring_regex(words.filter(plain), PARTS, "\\0\t"), "\t")
        others = [[word[a:b] for _, (a, b) in self.cut(word)] for word in words.filter(pc.invert(plain)).to_pylist()]
        parts = pa.concat_arrays([parts, pa.array(others, parts.type)])
        numbers = self._numbers(parts.flatten())
        ids, bounds = _join(self.ids, self.bounds, numbers)
        place = np.empty(len(words), np.int64)
        place[np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(words))
        return ids, bounds[parts.offsets.to_numpy()], place

    def encode_all(self, texts: pa.StringArray) -> list[np.ndarray]:
        """Ids of each text as 32-bit integers; a null or empty text has none."""
        if not len(texts):
            return []
        texts, whole = pc.fill_null(texts, ""), np.zeros(len(texts), bool)
        for token in self.special:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        alone = {int(i): self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids for i in np.flatnonzero(whole)}
        texts = pc.if_else(pa.array(whole), "", texts) if alone else texts
        words = pc.split_pattern(texts, " ")
        blank = np.flatnonzero(pc.match_substring_regex(texts, BLANK).to_numpy(zero_copy_only=False))
        if len(blank):
            order = np.arange(len(texts))
            order[blank] = len(texts) + np.arange(len(blank))
            own = pa.array([BOUNDARY.split(texts[i].as_py()) for i in blank], words.type)
            words = pa.concat_arrays([words, own]).take(pa.array(order))
        at, found = words.offsets.to_numpy() - words.offsets[0].as_py(), words.flatten().dictionary_encode()
        # All words have a space before them but the first ones of the texts.
        numbers, distinct = found.indices.to_numpy().astype(np.int64), found.dictionary
        first, numbers[at[:-1]] = np.unique(numbers[at[:-1]], return_inverse=True)
        numbers[at[:-1]] += len(distinct)
        ids, bounds, place = self._words(pa.concat_arrays([
            pc.binary_join_element_wise("", distinct, " "), distinct.take(pa.array(first))]))
        ids, bounds = _join(ids, bounds, place[numbers])
        ends = bounds[at].tolist()
        return [np.array(alone[i], np.int32) if i in alone else ids[ends[i]:ends[i + 1]] for i in range(len(texts))]

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all(pa.array([text], pa.string()))[0]


class SharedEncoder:
    """An encoder to broadcast: sent as the tokenizer's file, and built where it is first used.

    Spark's Python workers serve many tasks, and each one finds the words
    learnt before it. A worker lets go of the encoder, as of any broadcast
    value, when it turns to tasks that do not use it.
    """

    def __init__(self, spec: str):
        self.spec = spec

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.spec)

    def __getstate__(self) -> dict:
        return {"spec": self.spec}
