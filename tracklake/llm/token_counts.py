"""Count document tokens for a byte-level BPE vocabulary without materializing the tokens."""

import json
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from tracklake.errors import MissingInputError, UnusableInputError
from tracklake.llm.frames import make_text_udf, with_struct_fields
from tracklake.llm.kernels.byte_pairs import TokenCounter


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count without inserted special tokens, truncation or padding.

    ``tokenizer_file`` is a ``tokenizers`` library JSON file on the submitting machine. A special
    token that appears in the text counts as one token. Null and empty texts have zero tokens. Rows
    are counted independently, including duplicates, without a shuffle.
    """
    counter = load_token_counter(tokenizer_file)
    count_udf = make_text_udf(
        lambda texts: {"n_tokens": counter.count_texts(texts)}, "n_tokens bigint"
    )
    return with_struct_fields(docs, count_udf("text"))


def load_token_counter(tokenizer_file: str) -> TokenCounter:
    """Build a ``TokenCounter`` from the merges and special tokens in ``tokenizer_file``."""
    path = Path(tokenizer_file)
    if not path.is_file():
        raise MissingInputError(f"Cannot find the tokenizer at {tokenizer_file}")
    config = json.loads(path.read_bytes()) if path.suffix == ".json" else {}
    if not _is_plain_byte_level(config):
        raise UnusableInputError(
            f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
        )
    merges = [
        tuple(merge.split(" ") if isinstance(merge, str) else merge)
        for merge in config["model"]["merges"]
    ]
    return TokenCounter(merges, [token["content"] for token in config["added_tokens"]])


def _is_plain_byte_level(config: dict[str, Any]) -> bool:
    """Check for byte-level BPE with standard pre-tokenization and no normalizer or extra options."""
    model = config.get("model", {})
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"]
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            for token in config["added_tokens"]
        )
    )
