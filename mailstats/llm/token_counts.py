"""Token counts without token ids.

The tokens of a text are those of its pre-tokens.  Each distinct one is
tokenised once, only its number of tokens is kept, and a document's count is
the sum of those numbers over its pre-tokens.  They meet in a bounded table
inside each task: sending every document's pre-tokens through a shuffle would
move more data than the texts.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from mailstats.llm.texts import per_column, slices, with_results
from mailstats.llm.units import Units, is_byte_level, library_ids

FIELDS = {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}


def one_by_one(count):
    """The function from a column of texts to its counts, from one for a text."""
    return lambda texts: np.array([count(t or "") for part in slices(texts) for t in part], np.int64)


def count_pieces(model: bytes, is_json: bool):
    """A function from a column of texts to their numbers of tokens."""
    if not is_json:
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return one_by_one(lambda text: len(pieces.encode(text)))

    from tokenizers import Tokenizer

    tokenizer, spec = Tokenizer.from_str(model.decode()), json.loads(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not is_byte_level(spec):
        return one_by_one(lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids))
    ids = library_ids(tokenizer, spec)
    return Units(spec, lambda new: list(map(len, ids(new)))).sums


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it has more than
    ``limit`` tokens.  ``tokenizer_path`` names a ``.json`` file of the
    tokenizers library or a ``.model`` file of sentencepiece.

    Null and empty texts have 0 bytes and 0 tokens.  Vocabularies that don't
    split text into byte-level pre-tokens count each text as one piece."""
    with open(tokenizer_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    is_json = tokenizer_path.endswith(".json")

    def start():
        count = count_pieces(model.value, is_json)

        def columns(texts: pa.Array):
            n = count(texts)
            return pc.binary_length(texts).fill_null(0), n, n > limit

        return columns

    return with_results(docs, start, FIELDS, id_col, text_col, apply=per_column)
