"""SentencePiece IDs and decoded texts against the library itself."""

from __future__ import annotations

import os
import random

from sentencepiece import SentencePieceProcessor
from texts import ODD, documents, prose

from ridemart.llm.sentence_pieces import PieceModel, decode_ids, encode_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
MIXED = "".join(random.Random(1).choice("ab c\n▁,.é梦𝒳") for _ in range(900))
TEXTS = [*ODD, "</s> <0x41> <unk>", "tabs\tand\r\nbreaks", "▁▁ a", "日本語 🙂 \x00", " " * 700, "=-" * 900, "ab" * 9000, prose(1, 3000), MIXED, "twice", "twice"]


def test_ids_and_texts_equal_the_librarys(spark):
    library = SentencePieceProcessor(model_file=FILE)
    got = {r.doc_id: r for r in decode_ids(encode_texts(documents(spark, TEXTS), FILE), FILE).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        expected = library.encode(text or "", add_eos=True)
        assert (got[i].ids, got[i].text) == (expected, library.decode(expected)), text


def test_any_ids_decode_as_in_the_library():
    library, model, chosen = SentencePieceProcessor(model_file=FILE), PieceModel(FILE), random.Random(2)
    for _ in range(3000):
        ids = [chosen.choice((chosen.randrange(262), chosen.randrange(32000))) for _ in range(chosen.randrange(9))]
        assert model.decode(ids) == library.decode(ids), ids


def test_empty_tables_and_null_ids(spark):
    assert encode_texts(documents(spark, []), FILE).count() == 0
    rows = spark.createDataFrame([(1, None), (2, [])], "doc_id bigint, ids array<int>")
    assert [r.text for r in decode_ids(rows, FILE).collect()] == ["", ""]
