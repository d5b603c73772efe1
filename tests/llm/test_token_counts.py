"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os

from texts import ODD, documents, prose
from tokenizers import Tokenizer

from ridemart.llm.token_counts import count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [*ODD, "It's 12 o'clock,  isn't it?\n\n  Yes!", "<|endoftext|> inside", "日本語 text ½ x²", "a b c ​", "tail  ", prose(1, 3000), "It's", "It's"]


def test_counts_equal_the_tokenizers(spark):
    tokenizer = Tokenizer.from_file(FILE)
    got = {r.doc_id: r for r in count_tokens(documents(spark, TEXTS), FILE, frequent=16).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        expected = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (expected, len((text or "").encode()), expected > 1024), text


def test_empty_table(spark):
    assert count_tokens(documents(spark, []), FILE).count() == 0
