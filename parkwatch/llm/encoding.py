"""Token ids of many texts, encoding each distinct word once per task.

Every pattern-based tokenizer here starts a new token where white space
begins after other text, so a text's ids are those of its pieces (leading white space
and the word after it) joined. Pieces repeat often; their ids are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from string import ascii_letters

import numpy as np

# White space as Unicode has it: Python's \s without the four separators \x1c-\x1f.
PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
UNEVEN = re.compile(r"\s\s|^\s|\s\Z")
REMEMBERED = 1_000_000
CHARS_AT_ONCE = 1_000_000


class _Numbers(dict):
    """Gives each new word the next number, and lists the words that are new."""

    def __init__(self):
        super().__init__({None: 0})
        self.new: list[str | tuple[str]] = []

    def __missing__(self, word: str | tuple[str]) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """``values`` with room for ``size`` of them; it doubles, so that values are seldom copied."""
    return values if size <= len(values) else np.concatenate([values, np.zeros(max(len(values), size - len(values)), dtype=values.dtype)])


def _is_even(text: str) -> bool:
    """Whether the text's white space is single and stands between words."""
    flat = text.replace("\n", " ")
    if flat.isprintable():  # no white space but these spaces
        return not ("  " in flat or flat.startswith(" ") or flat.endswith(" "))
    return not UNEVEN.search(text)


def _letter_form(tokenizer, before: str) -> tuple[str, bool] | None:
    """How ``before`` and a word of ASCII letters reach the model of a ``tokenizers`` object: what stands before the letters, and whether they are lower-cased.

    None if such words are split or changed otherwise.
    """
    if tokenizer.pre_tokenizer is None or any(t.content.strip().isalpha() for t in tokenizer.get_added_tokens_decoder().values()):
        return None
    text = before + ascii_letters
    parts = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text)
    for letters in (ascii_letters, ascii_letters.lower()):
        if len(parts) == 1 and parts[0][0].endswith(letters):
            return parts[0][0].removesuffix(letters), letters != ascii_letters
    return None


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file and ends each with ``end_id``.

    Strings of special tokens inside a text become those tokens, as the tokenizer
    does by itself. The ids of about ``remembered`` distinct words are kept between calls, which
    may take some 200 MB. Each task makes its own encoder, so that idle workers hold none: later tasks bring
    mostly other words, and loading the file takes a fifth of a second.
    """

    def __init__(self, path: str, end_id: int, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer(self.tokenizer.model)
        self.letter_forms = [_letter_form(self.tokenizer, before) for before in (" ", "")]
        self.end_id = end_id
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.n_ids = 1
        self.ids = np.array([self.end_id], dtype=np.uint32)
        self.starts = np.array([0], dtype=np.int64)
        self.lengths = np.array([1], dtype=np.int64)

    def _joined(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words with these numbers in a row, and where each word's ids end."""
        lengths = self.lengths[which]
        after = np.cumsum(lengths)
        take = np.repeat(self.starts[which] - after + lengths, lengths)
        take += np.arange(len(take))
        return self.ids[take], after

    def _keep(self, which: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember ``ids``, of which the words with these numbers have ``sizes`` each."""
        self.starts[which], self.lengths[which] = self.n_ids + np.cumsum(sizes) - sizes, sizes
        self.ids = _with_room(self.ids, self.n_ids + len(ids))
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        self.n_ids += len(ids)

    def _learn(self) -> None:
        """Remember the ids of the new words.

        A plain string stands for a space and the word, or for the word alone if it follows a line break, which is a
        piece of its own. A tuple's string stands for itself. A comma or full stop after a letter is a token of its own, so
        such words take the ids of the word without it. Words of ASCII letters need no normalising or splitting and go
        straight to the model's merges.
        """
        plain, plain_at, others, others_at, parts, marked_at = [], [], [], [], [], []
        new = self.numbers.new
        for i, word in enumerate(new, len(self.numbers) - len(new)):  # words without their mark join the list on the way
            if isinstance(word, tuple) or word == "\n":
                others.append(word[0])
                others_at.append(i)
            elif word[-1] in ",." and word[-2:-1].isalpha():
                parts += self.numbers[word[:-1]], self.numbers[word[-1],]
                marked_at.append(i)
            else:
                alone = word[0] == "\n"
                text, form = word[1:] if alone else word, self.letter_forms[alone]
                if form and text.isascii() and text.isalpha():
                    plain.append(form[0] + (text.lower() if form[1] else text))
                    plain_at.append(i)
                else:
                    others.append(text if alone else " " + text)
                    others_at.append(i)
        new.clear()
        self.starts, self.lengths = _with_room(self.starts, len(self.numbers)), _with_room(self.lengths, len(self.numbers))
        for tokenizer, which, pieces in (self.tokenizer, others_at, others), (self.merges, plain_at, plain):
            if pieces:
                found = tokenizer.encode_batch([pieces], is_pretokenized=True, add_special_tokens=False)[0]
                self._keep(which, np.array(found.ids, dtype=np.uint32), np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(pieces)))
        if marked_at:
            ids, after = self._joined(np.array(parts, dtype=np.int64))
            self._keep(marked_at, ids, np.diff(after[1::2], prepend=0))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the bounds of each text's ids: text i has ids[bounds[i]:bounds[i + 1]]."""
        if len(self.numbers) > self.remembered:
            self._forget()
        number = self.numbers.__getitem__
        order: list[int] = []
        ends = np.empty(len(texts), dtype=np.int64)
        for i, text in enumerate(texts):
            if not _is_even(text):
                order.extend([number((piece,)) for piece in PIECE.findall(text)])
            elif text:
                order.extend(map(number, ("\n" + text.replace("\n", " \n \n")).split(" ")))
            order.append(0)
            ends[i] = len(order)
        if self.numbers.new:
            self._learn()
        ids, after = self._joined(np.array(order, dtype=np.int64))
        return ids, np.concatenate([[0], after[ends - 1]]).astype(np.int64)


def in_blocks(texts: list[str | None], chars: int = CHARS_AT_ONCE) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``chars`` characters, each with its first index; null becomes empty."""
    first, block, size = 0, [], 0
    for i, text in enumerate(texts):
        block.append(text or "")
        size += len(text or "")
        if size >= chars:
            yield first, block
            first, block, size = i + 1, [], 0
    if block:
        yield first, block
