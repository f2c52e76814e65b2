"""Tests for greedy WordPiece token counting."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm.corpus import assert_columns_preserved, make_documents
from tests.support import collect_dicts, collect_tuples
from voxmart.llm import queries
from voxmart.llm.token_counts import SubwordCounter, count_tokens, read_vocabulary


def count_tokens_greedily(word: bytes, vocab: set[bytes]) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (end for end in range(len(remaining), 0, -1) if remaining[:end] in vocab),
            None,
        )
        if match_length is None:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.sets(st.from_regex(rb" ?[ab]{1,4}| ", fullmatch=True), max_size=14),
    st.text("ab", min_size=1, max_size=12),
)
def test_automaton_matches_greedy_reference(vocab, word):
    assert SubwordCounter(vocab).count(word.encode()) == count_tokens_greedily(
        word.encode(), vocab
    )


def test_sample_corpus_counts_match_greedy_reference(spark, data_root):
    vocab = set(
        read_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        )
    )
    texts = collect_tuples(
        queries.read_table(spark, data_root / "sf0.001", "documents"), "doc_id", "text"
    )
    words_by_doc = {doc_id: text.encode().split() for doc_id, text in texts}
    assert collect_tuples(queries.token_counts(spark, str(data_root / "sf0.001"))) == [
        (
            doc_id,
            len(words),
            sum(count_tokens_greedily(word, vocab) for word in words),
            0,
        )
        for doc_id, words in words_by_doc.items()
    ]


def test_wordpiece_counts_match_huggingface_tokenizer(spark, tmp_path):
    vocab = ["[UNK]", "a", "abcdx", "é", "##b", "##c", "##cdy", "##dz", "##é"]
    (tmp_path / "vocab.txt").write_text("\n".join(vocab), encoding="utf-8")
    tokenizer = WordPiece(
        {token: token_id for token_id, token in enumerate(vocab)}, unk_token="[UNK]"
    )
    words = ["abcdz", "abcdx", "abcdy", "abcd", "b", "éé", "aè", "abcdxbb"]
    counts_df = count_tokens(
        make_documents(spark, words), read_vocabulary(tmp_path / "vocab.txt")
    )
    assert collect_tuples(counts_df, "doc_id", "n_tokens", "n_unknown") == [
        (doc_id, len(tokens), int(tokens[0].id == 0))
        for doc_id, tokens in enumerate(map(tokenizer.tokenize, words))
    ]


def test_handles_edge_case_rows(spark):
    vocab = [b" a", b"a", b"aaa"]
    conflicting_columns = ["row", "counts"]
    input_rows = [
        None,
        "",
        " \t\n",
        (3, "a aa\nb"),
        (3, "a aa\nb"),
        (None, "a" * 600_001),
    ]
    counts_df = count_tokens(
        make_documents(spark, input_rows, [*conflicting_columns, "n_tokens"]), vocab
    )

    assert_columns_preserved(collect_dicts(counts_df), conflicting_columns)
    expected = [
        (None, 1, 200_001, 0),
        (0, 0, 0, 0),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 3, 4, 1),
        (3, 3, 4, 1),
    ]
    assert (
        collect_tuples(counts_df, "doc_id", "n_words", "n_tokens", "n_unknown")
        == expected
    )
    assert collect_dicts(count_tokens(make_documents(spark, []), vocab)) == []
