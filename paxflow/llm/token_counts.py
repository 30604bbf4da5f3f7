"""Count the word pieces of texts without building the pieces.

Greedy longest-match tokenisation walks a trie of the vocabulary.  Where the walk
fails, a failure link leads to the node for what is left after the pieces that
are certain by then, and the link knows how many those are.  One pass over a
word's bytes gives its number of pieces.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paxflow.llm.columns import read_texts

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
# Distinct words whose counts a worker remembers, and the longest that it does.
REMEMBERED, LONGEST = 300_000, 64
ROOT, NOWHERE = 0, -1


class PieceCounter:
    """Counts greedy longest-match pieces; a word that no pieces spell counts as one."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.next: list[dict[int, int]] = [{}]
        ends = set()
        for token in vocabulary:
            node = ROOT
            for byte in token:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                node = self.next[node][byte]
            if token:
                ends.add(node)
        self._link(ends)
        self.known: dict[bytes, int] = {}

    def _link(self, ends: set[int]) -> None:
        """Sets for every node where to go on when no edge fits, and how many pieces end by that."""
        self.fail, self.popped = [NOWHERE] * len(self.next), [0] * len(self.next)
        level = [ROOT]
        while level:
            below = []
            for parent in level:
                for byte, node in self.next[parent].items():
                    below.append(node)
                    if node in ends:
                        self.fail[node], self.popped[node] = ROOT, 1
                        continue
                    back, popped = self.fail[parent], self.popped[parent]
                    while back != NOWHERE and byte not in self.next[back]:
                        popped += self.popped[back]
                        back = self.fail[back]
                    if back != NOWHERE:
                        self.fail[node], self.popped[node] = self.next[back][byte], popped
            level = below

    def pieces(self, word: bytes) -> int:
        """How many pieces greedy longest match cuts ``word`` into."""
        node, count = ROOT, 0
        for byte in word:
            while byte not in self.next[node]:
                count += self.popped[node]
                node = self.fail[node]
                if node == NOWHERE:
                    return 1
            node = self.next[node][byte]
        while node != ROOT:
            count += self.popped[node]
            node = self.fail[node]
            if node == NOWHERE:
                return 1
        return count

    def count(self, text: bytes, mark: bytes = b" ") -> tuple[int, int]:
        """Words of a text, and their pieces; each word is looked up with ``mark`` before it."""
        words = WORD.findall(text)
        total = 0
        for word, times in Counter(words).items():
            pieces = self.known.get(word)
            if pieces is None:
                pieces = self.pieces(mark + word)
                if len(word) <= LONGEST:
                    if len(self.known) >= REMEMBERED:
                        self.known.clear()
                    self.known[word] = pieces
            total += pieces * times
        return len(words), total


@lru_cache(maxsize=2)
def _counter(ranks: bytes) -> PieceCounter:
    return PieceCounter(base64.b64decode(line.split()[0]) for line in ranks.splitlines())


def piece_counts(text: Column, ranks: bytes) -> Column:
    """A struct ``n_words, n_tokens`` for a text, by the tokens of a rank file.

    ``ranks`` is the content of a file of base64 tokens with their ranks, in which
    a leading space marks tokens that begin a word.  NULL and empty texts have
    no words and no tokens.
    """

    @F.arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(ranks)
        counts = [counter.count(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in texts]
        words, tokens = zip(*counts) if counts else ((), ())
        return pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["n_words", "n_tokens"])

    return count.asNondeterministic()(text)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its words and the word pieces that greedy longest match cuts them into."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = read_texts(spark, base_dir, "documents")
    return docs.select("doc_id", piece_counts(F.col("text"), ranks).alias("c")).select("doc_id", "c.*")
