"""Byte-pair encoding against the tokenizers library."""

from functools import cache

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from querylake.llm import bpe
from querylake.llm.tokenizing import tokenizer_file

from .rows import odd_documents

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@cache
def _library(name):
    return Tokenizer.from_str(tokenizer_file(name))


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text(st.sampled_from(" \n\t\x1c\x85 abctheing'sZ19.,-é́Σİ日") | st.characters(codec="utf-8"), max_size=60), max_size=4))
@example(texts=["a<|endoftext|><|startoftext|>b c", "<|endoftext|>", "x <|ENDOFTEXT|>"])
@example(texts=["the" * 400, "ab" * 50 + " " + "z" * 33, "z" * 32])
def test_ids_and_texts_equal_the_library(name, texts):
    made = bpe.codec(tokenizer_file(name))
    wanted = [_library(name).encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in made.encode_all(pa.array(texts, pa.string()))] == wanted
    decoded = [_library(name).decode(ids, skip_special_tokens=False) for ids in wanted]
    assert made.decode_all(pa.array(wanted, pa.list_(pa.int32()))).to_pylist() == decoded


@pytest.mark.parametrize("name", FILES)
def test_documents(spark, name):
    docs = odd_documents(spark)
    found = bpe.encode_and_decode(docs, tokenizer_file(name)).collect()
    wanted = []
    for row in docs.collect():
        ids = _library(name).encode(row.text or "", add_special_tokens=False).ids
        wanted.append((row.doc_id, ids, _library(name).decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)
    assert bpe.encode_and_decode(docs.limit(0), tokenizer_file(name)).count() == 0
