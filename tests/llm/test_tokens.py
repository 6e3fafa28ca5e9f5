"""Tests for the encoder against the reference tokenizer and for token file round trips."""

from __future__ import annotations

import os
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from roadledger.llm.token_files import read_token_files, write_token_files
from roadledger.llm.tokens import Encoder, default_tokenizer_path
from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"abZ  \n\t.,'1é😀  \x1c\x85@[`{",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@cache
def forgetful_encoder(path: str) -> Encoder:
    return Encoder(Path(path).read_text(), remembered_bytes=2000)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_encoder_matches_full_text_tokenization(name, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    expected = [
        brute.tokenizer(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    token_ids, token_counts = forgetful_encoder(path).encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    assert token_counts.tolist() == list(map(len, expected))
    assert token_ids.tolist() == sum(expected, [])


def test_token_files_round_trip_all_docs_in_id_order(spark, tmp_path, uncoalesced):
    docs = [
        *((37 * seed % 101, generate_text(seed, seed)) for seed in range(101)),
        *EDGE_CASE_DOCS,
    ]
    output_dir = str(tmp_path / "a folder")
    manifest = write_token_files(
        with_clashing_columns(create_docs_df(spark, docs)),
        output_dir,
        default_tokenizer_path(),
        2,
    )
    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )

    assert len(manifest["parts"]) > 3
    assert [row.doc_id for row in rows] == [
        *sorted(doc_id for doc_id, _ in docs if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    expected = [
        (doc_id, brute.pack_token_ids(brute.encode_text(text, 2)))
        for doc_id, text in docs
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_can_be_memory_mapped_with_numpy(spark, tmp_path, end_id, dtype):
    docs = [(2, "second text"), (1, "first"), (3, None)]
    manifest = write_token_files(
        create_docs_df(spark, docs), str(tmp_path), default_tokenizer_path(), end_id
    )
    (part,) = manifest["parts"]
    tokens = np.memmap(tmp_path / f"{part['name']}.tokens", dtype, "r")
    offsets = np.memmap(tmp_path / f"{part['name']}.offsets", "<u8", "r")
    assert manifest["dtype"] == dtype and part["base"] == 0
    assert [tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        brute.encode_text(text, end_id) for _, text in sorted(docs)
    ]


def test_ignores_failed_attempt_files_and_rejects_corrupt_files(spark, tmp_path):
    docs_df = create_docs_df(spark, [(1, "some text")])
    (tmp_path / "00000000-failed.tokens").write_bytes(b"half written")
    (part,) = write_token_files(docs_df, str(tmp_path), default_tokenizer_path(), 2)[
        "parts"
    ]
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), default_tokenizer_path(), 2)
    (tmp_path / f"{part['name']}.tokens").write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="size that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("docs", [[], [(None, None)]])
def test_handles_empty_and_all_null_input(spark, tmp_path, docs):
    write_token_files(
        create_docs_df(spark, docs), str(tmp_path / "new"), default_tokenizer_path(), 2
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path / "new")),
        [(None, 0, 1, brute.pack_token_ids([2]))] * len(docs),
    )
