"""Fast token identifiers from a ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: Words whose identifiers a worker keeps.  At half this number it starts a new half and drops the older one, so
#: words in use stay known.
KEPT_WORDS = 1_000_000

# Letters of plain words: those of ASCII and Latin-1.
_LETTERS = [chr(x) for x in range(65, 256) if chr(x).isalpha() and chr(x) not in "ªµº"]
# A plain word, perhaps after a space and before ASCII symbols other than the apostrophe, which forms contractions.
_PLAIN = re.compile(f"( ?[{''.join(_LETTERS)}]+)([!-&(-/:-@[-`{{-~]*)")


class Encoder:
    """Encodes texts word by word and keeps the identifiers of words it has seen.

    Text is only cut before a single space that follows a non-space.  No token of a tokenizer that splits
    at white space reaches across such a place, so the identifiers equal those of the whole text.

    Normalising and splitting cost more than the model itself.  A plain word is one piece of any text, so it goes
    to the model directly, each letter in the form that the tokenizer gives it.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._letters = {ord(x): self._piece(x) for x in _LETTERS}
        self._letters[ord(" ")] = self._piece(" a")[: -len(self._piece("a"))]
        a, self._line_end, both = self._encode(["a", "\n", "a\na"])
        self._match = _PLAIN.fullmatch if self._letters[97] else lambda part: None
        self._splits_lines = both == a + self._line_end + a

    def _piece(self, text: str) -> str:
        """The only piece that the tokenizer makes of ``text`` before the model sees it; empty if there are more."""
        if self._tokenizer.normalizer:
            text = self._tokenizer.normalizer.normalize_str(text)
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(text) if self._tokenizer.pre_tokenizer else []
        return pieces[0][0] if len(pieces) == 1 else ""

    def _plain(self, part: str) -> bytes | None:
        """The identifiers of a plain word with its stops, or of lines that start and end with such; None for others."""
        plain = self._match(part)
        if plain:
            word, stops = plain.groups()
            known = self._known
            ids = known.get(word)
            if ids is None:
                ids = known[word] = array("I", [x.id for x in self._model.tokenize(word.translate(self._letters))]).tobytes()
            if stops:
                if stops not in known:
                    known[stops] = self._encode([stops])[0]
                ids = known[part] = ids + known[stops]
            return ids
        # A word with the one on the next line hardly ever comes again, so it isn't kept.
        lines = part.split("\n")
        if len(lines) == 1 or not self._splits_lines or any(x[:1].isspace() for x in lines[1:]):
            return None
        ids = [self._plain(x) if self._match(x) else None for x in lines]
        return None if None in ids else self._line_end.join(ids)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        """The identifiers of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if len(self._known) > KEPT_WORDS // 2:
            self._known, self._older = {}, self._known
        first, *rest = text.split(" ")
        ids = self._joined([first, *[" " + x for x in rest]])
        if ids is not None:
            return ids
        *parts, last = re.split(r"(?<=\S)(?= )", text)
        if last[-1].isspace():
            return self._joined(parts) + self._encode([last])[0]
        return self._joined([*parts, last])

    def _joined(self, parts: list[str]) -> bytes | None:
        """The identifiers of all parts; None if one is empty or ends in white space, and so isn't a part of its own."""
        found = list(map(self._known.get, parts))
        other = []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            part = parts[i]
            ids = self._older.get(part)
            if ids is None:
                ids = self._plain(part)
                if ids is None:
                    if not part or part[-1].isspace():
                        return None
                    other.append(i)
            else:
                self._known[part] = ids
            found[i] = ids
        if other:
            for i, ids in zip(other, self._encode([parts[i] for i in other]), strict=True):
                found[i] = self._known[parts[i]] = ids
        return b"".join(found)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer file's content; it lives as long as the worker."""
    return Encoder(definition)


def definition(path: str) -> str:
    """The content of a tokenizer file, to be sent to the workers (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()
