import os

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from tracklake.errors import MissingInputError, UnusableInputError
from tracklake.llm.token_counts import load_token_counter

PIECES = [" ", "  ", "\n", " ", " ", "　", "\x1f", "'s", "'", "<|endoftext|>", "aaa"]
TEXTS = st.lists(st.sampled_from(PIECES) | st.text(max_size=5), max_size=25).map(
    "".join
)


def test_missing_or_unsupported_tokenizer_raises(tmp_path):
    with pytest.raises(MissingInputError):
        load_token_counter(str(tmp_path / "absent.json"))
    (tmp_path / "pieces.json").write_text('{"model": {"type": "WordPiece"}}')
    with pytest.raises(UnusableInputError):
        load_token_counter(str(tmp_path / "pieces.json"))
