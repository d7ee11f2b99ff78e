"""Tests that the WordPiece automaton's token counts match greedy longest-match tokenization."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from labtally.llm.pieces import SPACE_MARKER
from labtally.llm.queries import document_token_counts, read_table
from labtally.llm.token_counts import WordPieceCounter, count_tokens
from tests.llm.corpus import edge_case_rows, split_on_whitespace
from tests.results import get_physical_plan

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=14)


def greedy_token_count(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word.removeprefix(max(matches, key=len)), count + 1
    return count


@settings(database=None, deadline=None, max_examples=400)
@given(
    PIECES,
    PIECES,
    st.sets(st.sampled_from("abc")),
    st.lists(st.text("abc", max_size=14)),
)
def test_counts_match_greedy_tokenization_for_any_vocabulary(
    initial_pieces, continuation_pieces, letters, words
):
    vocabulary = initial_pieces | letters, continuation_pieces | letters
    counter = WordPieceCounter(*vocabulary)

    for word in [
        *words,
        *(
            piece[:-1] + suffix
            for piece in initial_pieces
            for suffix in continuation_pieces
        ),
    ]:
        assert counter.count(word) == greedy_token_count(word, *vocabulary)


def test_failure_transition_can_pop_multiple_pieces():
    counter = WordPieceCounter.of_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )

    assert [
        counter.count(word) for word in ("abcdx", "abcdz", "abcdy", "abcd", "b")
    ] == [1, 4, 3, 0, 0]


def test_repeated_long_partial_matches_do_not_backtrack():
    counter = WordPieceCounter(["a"], ["a", "a" * 20_000 + "b"])

    assert counter.count("a" * 200_000) == 200_000


def test_sample_counts_match_tokenizers_library(spark, sample_root, pieces):
    data_dir = str(sample_root / "sf0.001")
    tokens = [
        piece[1:] if piece[0] == SPACE_MARKER else f"\t{piece}" for piece in pieces.ids
    ]
    tokens += [piece for piece in pieces.ids if len(piece) == 1]
    reference = WordPiece(
        {token: i for i, token in enumerate(["[UNK]", *tokens])},
        continuing_subword_prefix="\t",
    )

    counts = (
        document_token_counts(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .collect()
    )

    assert len(counts) == 200
    assert all(
        row.n_tokens
        == sum(len(reference.tokenize(word)) for word in split_on_whitespace(row.text))
        for row in counts
    )


def test_counts_tokens_for_all_edge_case_rows(odd_documents, table):
    letters = set("abcdefghijklmnopqrstuvwxyz")
    counter = WordPieceCounter(letters, letters)

    def get_expected_counts(words: list[str]) -> tuple[int, int, int]:
        unknown_count = sum(not set(word) <= letters for word in words)
        return (
            len(words),
            sum(len(word) for word in words if set(word) <= letters) + unknown_count,
            unknown_count,
        )

    counts_df = count_tokens(odd_documents, counter)

    assert Counter(row[1:] for row in counts_df.collect()) == Counter(
        get_expected_counts(split_on_whitespace(row["text"]))
        for row in edge_case_rows()
    )
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(table([]), counter).collect() == []
