"""Runs found from Lyndon roots, against their definition."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from querylake.llm import periodic_runs

from .rows import odd_documents

LETTERS = st.one_of(
    st.lists(st.integers(0, 2), max_size=40),
    st.builds(lambda head, root, n, cut, tail: head + (root * n)[: len(root) * n - cut] + tail, *[st.lists(st.integers(0, 3), max_size=6)] * 2, st.integers(1, 9), st.integers(0, 3), st.lists(st.integers(0, 3), max_size=12)),
)


def _by_definition(word, times, least):
    found, size = [], len(word)
    for start in range(size):
        for period in range(1, size - start):
            if start and start + period <= size and word[start - 1] == word[start + period - 1]:
                continue  # begins earlier
            end = start + period
            while end < size and word[end] == word[end - period]:
                end += 1
            length = end - start
            smaller = any(all(word[n] == word[n - p] for n in range(start + p, end)) for p in range(1, period))
            if length >= max(least, times * period) and not smaller:
                found.append((start, length, period))
    return found


@settings(max_examples=400, deadline=None)
@given(word=LETTERS)
def test_lyndon_words_are_the_longest(word):
    # A suffix's longest Lyndon word ends where the next smaller suffix begins.
    wanted = [next((k for k in range(i + 1, len(word)) if word[k:] < word[i:]), len(word)) - i for i in range(len(word))]
    assert periodic_runs.lyndon_lengths(word) == wanted


@settings(max_examples=400, deadline=None)
@given(word=LETTERS, times=st.integers(2, 5), least=st.sampled_from([1, 6]))
def test_runs_equal_their_definition(word, times, least):
    assert periodic_runs.text_runs(word, times, least) == _by_definition(word, times, least)


def test_a_long_text_of_few_words_takes_time_in_proportion():
    word = [0] * 300_000 + [1, 2] * 200_000
    assert periodic_runs.text_runs(word) == [(0, 300_000, 1), (300_000, 400_000, 2)]


def test_documents(spark):
    texts = ["a b c " * 5 + "end", "x x x x x", "x  x\tx\nx x x", "é́ é é é é é é"]
    rows = [(100 + n, text, "", "", "") for n, text in enumerate(texts)]
    docs = odd_documents(spark).where("doc_id IS NULL OR doc_id != 5").union(spark.createDataFrame(rows, odd_documents(spark).schema))
    found = {row.doc_id: (list(map(tuple, row.runs)), row.collapsed) for row in periodic_runs.periodic_runs(docs).collect()}
    assert found[0] == found[1] == found[2] == ([], "")
    assert found[100] == ([(0, 15, 3)], "a b c end")
    assert found[101] == ([], "x x x x x")
    assert found[102] == ([(0, 6, 1)], "x")
    assert found[103] == ([(1, 6, 1)], "é́ é")
    assert found[None] == ([], "no id here")
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
