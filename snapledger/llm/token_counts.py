"""Token counts from a public tokenizer, without keeping the tokens.

The tokenizer drops white space and never lets a token cross it, so a text may be cut there and the
counts of its words added up.  Words are encoded once and remembered; unknown ones go through the
library in batches of bounded size.
"""

from __future__ import annotations

import os
from functools import lru_cache, partial

from pyspark.sql import DataFrame

from snapledger.llm.text_batches import GROUP_BYTES, map_texts

_REMEMBERED_WORDS = 500_000


class WordCounter:
    """Number of tokens of each text of a list."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_str(tokenizer_json).encode_batch_fast
        self.known: dict[bytes, int] = {}

    def learn(self, words: set[bytes]) -> None:
        batch, size = [], 0
        for word in words:
            batch.append(word)
            size += len(word) + 64
            if size > GROUP_BYTES // 4:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[bytes]) -> None:
        found = self.encode([word.decode("utf-8", "replace") for word in batch], add_special_tokens=False)
        self.known.update(zip(batch, map(len, found), strict=True))

    def __call__(self, texts: list[bytes]):
        if len(self.known) > _REMEMBERED_WORDS:
            self.known.clear()
        for text in texts:
            words = text.split()
            if new := set(words).difference(self.known):
                self.learn(new)
            yield len(text), sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def counter_of(tokenizer_json: str) -> WordCounter:
    return WordCounter(tokenizer_json)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file of the tokenizers library; by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def count_tokens(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    The tokenizer must drop white space, as those with word-end marks do.  A null or empty text has no
    tokens.  Rows are counted one by one: repeated rows, null ids and other columns make no difference.
    """
    return map_texts(documents, "n_bytes bigint, n_tokens bigint", partial(counter_of, tokenizer_json))
