"""Token-id files: exact round trips, random access and odd rows."""

import io
import zlib

import numpy as np
import pyarrow as pa
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from courtline.llm import token_files
from courtline.llm.shared import new_folder, open_folder
from courtline.llm.tokens import Encoder, tokenizer_definition

# Made up for the test: marks, case, digits, a special token's string, letters that change with case or composition.
TEXTS = ["It's THE end.", "a  b\tc\nd\x1c e", "", "x<|endoftext|>y", "ΟΔΟΣ Σ ÉTÉ été ǅ İstanbul", "12,5 km!! ... (ok)", "word. " * 400, " 　日本語 text"]


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 31, 32])
@pytest.mark.parametrize("n", [0, 1, 8, 1001])
def test_packing_round_trip(bits, n):
    ids = np.random.default_rng(bits).integers(0, 2**bits, n).astype("<u4")
    data = token_files.pack(ids, bits)
    assert len(data) == -(-n // 8) * bits
    assert token_files.unpack(data, bits, n).tolist() == ids.tolist()


def test_encoder_equals_tokenizer_on_whole_texts():
    definition = tokenizer_definition()
    plain = Tokenizer.from_str(definition)
    assert Encoder(definition).words_apart
    forgetful = Encoder(definition)
    forgetful.MOST_PIECES, forgetful.PORTION = 3, 20
    assert [x.tolist() for x in forgetful.encode(pa.array(TEXTS))] == [x.tolist() for x in Encoder(definition).encode(pa.array(TEXTS))]
    assert [x.tolist() for x in Encoder(definition).encode(pa.array(TEXTS))] == [plain.encode(x, add_special_tokens=False).ids for x in TEXTS]


def test_random_access(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 64)
    rng = np.random.default_rng(1)
    documents = [(k if k else None, rng.integers(0, 5000, n).astype("<u4")) for k, n in enumerate([3, 0, 200, 64, 1, 3000])]
    with open(tmp_path / "x", "wb") as out:
        assert token_files.write_ids(out, iter(documents), 13) == (6, 3268)
    with pa.OSFile(str(tmp_path / "x")) as source:
        file = token_files.TokenFile(source)
        for k, (doc_id, ids) in reversed(list(enumerate(documents))):
            assert file.doc_ids[k] == doc_id and file.document(k).tolist() == ids.tolist()
        assert [(d, i.tolist()) for d, _, i in file.documents(100)] == [(d, i.tolist()) for d, i in documents]


def test_written_files_hold_every_document(spark):
    rows = [(k, text, "clash") for k, text in enumerate(TEXTS)] + [(3, None, "x"), (None, "no id", None), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    folder = new_folder(spark, "test-ids")
    found = token_files.read_token_files(token_files.write_token_files(docs, folder, end_id=2), folder).collect()
    found.sort(key=lambda x: x.start)
    assert len(found) == len(rows)
    assert [x.doc_id for x in found] == sorted((x[0] for x in rows), key=lambda x: -1 if x is None else x)
    plain, at = Tokenizer.from_str(tokenizer_definition()), 0
    expected = sorted((-1 if i is None else i, zlib.crc32(np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes())) for i, t, _ in rows)
    assert sorted((-1 if x.doc_id is None else x.doc_id, zlib.crc32(x.ids)) for x in found) == expected
    for x in found:
        assert x.start == at
        at += len(x.ids) // 4


def test_empty_table(spark):
    folder = new_folder(spark, "test-ids")
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert token_files.read_token_files(files, folder).count() == 0
