"""Encoding of very long words."""

from __future__ import annotations

import json
import os
import random
import time
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from streamlearn.llm.bpe import WordEncoder


def test_a_word_of_a_million_letters_takes_seconds() -> None:
    content = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    encoder, library = WordEncoder(json.loads(content)), Tokenizer.from_str(content)
    draw = random.Random(3)
    for letters in ("abcdefghijklmnopqrstuvwxyz", "aeiou", "a"):
        word = "".join(draw.choices(letters, k=1_000_000))
        start = time.process_time()
        found = np.frombuffer(encoder.encode(word), np.uint32).tolist()
        assert time.process_time() - start < 30
        assert found == library.encode(word, add_special_tokens=False).ids
