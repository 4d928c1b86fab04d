import os
import random

import numpy as np

from daytally.llm.tokens import WordEncoder

# Made-up fragments: letters of several scripts, marks, digits, white space and control characters.
FRAGMENTS = [
    "a", "Bc", "é", "×", "ÿ", "ω", "́", "'s", "'ll", "'", "1", "23", "٣", "½", ".", ",", "$$", "_", "-", "漢", "😀",
    " ", " ", " ", "\n", "\n", "\t", "\r", "\x1c", "\x85", " ", "​", "\0", "<|endoftext|>",
]


def test_ids_equal_the_plain_tokenizer_call():
    # So small a memory is replaced all the time.
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), memory=300)
    pick = random.Random(4)
    texts = ["".join(pick.choices(FRAGMENTS, k=pick.randint(0, 25))) for _ in range(20_000)] + [None, ""]
    for start in range(0, len(texts), 500):
        part = texts[start : start + 500]
        for text, ids in zip(part, encoder.encode(part), strict=True):
            plain = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == plain, repr(text)
    assert encoder.encode([]) == []
