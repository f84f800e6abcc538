"""Word-by-word encoding against the tokenizer's own."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from vaultflow.llm import tokens


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_equals_encoding_whole_texts(tokenizers, monkeypatch, name):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 300)
    plain = Tokenizer.from_file(f"{tokenizers}/{name}")
    plain.encode_special_tokens = True
    encoder = tokens.Encoder(tokens.definition(f"{tokenizers}/{name}"))
    rng = random.Random(9)
    pieces = ["Word", "word.", "WORD,..", "it's", "I'LL", "'s", "é", "naïve,", "ÀÉß", " ñandÚ.", "ÿªµº", "ÆØå", "Σας", "İx", "12a", "a1.", "x\x1cy", " ", "́", "中文", "😀", "<|endoftext|>", ".", ",a", "a.b", "s", "t", "re", "one.\nTwo", "a,\n\nb", "end&&&", "x!?\n", "it`s", "[b]", "c\nd\n", "\t\tfoo", "bar\n\t\tfoo"]
    gaps = [" "] * 12 + ["  ", "\n", " \n ", "\t", "", "\x85", "　 "]
    texts = ["", " ", "  ", "a", " a", "a "] + ["".join(rng.choice(pieces + [rng.choice("abcXYZ") * rng.randrange(1, 9)]) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(3000)]
    for text in texts:
        want = np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode(text) == want, repr(text)
