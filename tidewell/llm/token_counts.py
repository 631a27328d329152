"""Token counts of whole texts, exactly as a tokenizer file's own library gives them.

A huge text is encoded in overlapping chunks. Each chunk knows where its pieces start; two
neighbours are spliced at a piece boundary both have found inside their overlap, and the overlap
grows until there is one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import read_table

#: White space and the word behind it. Byte-level tokenizers always part a text between a
#: character that is no white space and white space, whatever stands around them.
PIECE = re.compile(r"\s+\S*|\S+")
#: Control characters that Python counts as white space and the tokenizers don't, and the
#: signs that may begin a special token, which may hold white space: encoded without cutting.
UNCUT = re.compile(r"[\x1c-\x1f\x85]|<\|")
CHUNK = 65_536
OVERLAP = 256
MAX_CACHED = 1_200_000


class TokenCounter:
    """Counts the tokens of texts with one tokenizer file, remembering the counts of pieces."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def library_counts(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def piece_counts(self, pieces: list[str]) -> list[int]:
        new = list({p for p in pieces if p not in self.known})
        if len(self.known) + len(new) > MAX_CACHED:
            self.known.clear()
            new = list(set(pieces))
        self.known.update(zip(new, self.library_counts(new)))
        return [self.known[p] for p in pieces]

    def encoded(self, text: str, start: int, end: int) -> dict[int, int]:
        """Offsets of the pieces that end inside text[start:end], with the tokens up to each."""
        pieces = PIECE.findall(text, start, end)
        offsets = accumulate(map(len, pieces), initial=start)
        return dict(zip(offsets, accumulate(self.piece_counts(pieces), initial=0)))

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        """Tokens of one text, in chunks of ``chunk`` characters."""
        if UNCUT.search(text):
            return self.library_counts([text])[0]
        total, start = 0, 0
        while len(text) - start > chunk:
            # Chunk edges may fall inside a word, so neither edge counts as a boundary.
            middle, reach = start + chunk, overlap
            while True:
                low, high = max(start, middle - reach), min(len(text), middle + reach)
                left, right = self.encoded(text, start, high), self.encoded(text, low, min(len(text), high + 1))
                common = [b for b in left.keys() & right.keys() if low < b < high]
                if common or high == len(text):
                    break
                reach *= 4
            if not common:
                break
            splice = max(common)
            total += left[splice]
            start = splice
        return total + self.encoded(text, start, len(text))[len(text)]


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every whole text; a null text counts as empty.

    No begin, end or added special tokens; special strings inside a text count as the library
    takes them by default. ``tokenizer_path`` must be readable on every executor.
    """
    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"],
                                "n_tokens": [counter.count(t) for t in batch["text"]]})

    text = F.coalesce("text", F.lit(""))
    return (
        docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
        .mapInPandas(counts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, data_dir, "documents"), path)
