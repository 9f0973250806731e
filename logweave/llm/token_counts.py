"""Token counts under a unigram model, with scores shared along the prefixes of pre-tokens."""

from __future__ import annotations

import base64
import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from logweave.llm.byte_bpe import read_description
from logweave.llm.pieces import PRE_TOKEN, shared_table, with_values


class UnigramCounter:
    """Counts the tokens of the likeliest segmentation of pre-tokens.

    ``ranks`` gives each token's place by frequency. Token frequencies follow
    Zipf's law closely, so the cost of a token is the logarithm of its place;
    ties go to fewer tokens. A byte without a token of its own costs more than
    any token.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.costs = {token: math.log(rank + 2) for token, rank in ranks.items()}
        self.unknown = math.log(len(ranks) + 2) + 1
        longest: dict[int, int] = {}
        for token in ranks:
            longest[token[-1]] = max(longest.get(token[-1], 1), len(token))
        self.longest = longest

    def count_all(self, words: list[bytes]) -> dict[bytes, int]:
        """Tokens of every distinct word.

        Sorted words walk their trie from left to right: ``scores`` holds the
        best cost and count of each prefix on the path to the current word, and
        a word keeps those of the prefix that it shares with the one before.
        """
        counts: dict[bytes, int] = {}
        scores: list[tuple[float, int]] = [(0.0, 0)]
        costs, longest, unknown, path = self.costs, self.longest, self.unknown, b""
        for word in sorted(set(words)):
            shared, most = 0, min(len(path), len(word))
            while shared < most and path[shared] == word[shared]:
                shared += 1
            del scores[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                cost, count = scores[-1]
                best = (cost + costs.get(word[end - 1:end], unknown), count + 1)
                for start in range(max(0, end - longest.get(word[end - 1], 1)), end - 1):
                    token = costs.get(word[start:end])
                    if token is not None:
                        cost, count = scores[start]
                        if (cost + token, count + 1) < best:
                            best = (cost + token, count + 1)
                scores.append(best)
            path = word
            counts[word] = scores[-1][1]
        return counts

    def count_pieces(self, pieces: list[str]) -> list[int]:
        split = [[w.encode() for w in PRE_TOKEN.findall(piece)] for piece in pieces]
        counts = self.count_all([word for words in split for word in words])
        return [sum(map(counts.__getitem__, words)) for words in split]


def piece_counter(rank_file_text: str) -> Callable[[list[str]], list[int]]:
    """A counter for the text of a vocabulary file with lines of base-64 token and rank."""
    lines = (line.split() for line in rank_file_text.splitlines() if line)
    return UnigramCounter({base64.b64decode(token): int(rank) for token, rank in lines}).count_pieces


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """Count the tokens of every whole text (doc_id, text): doc_id and n_tokens.

    Null and empty texts have 0. Other columns of ``docs`` are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_description(docs.sparkSession, rank_file))  # a vocabulary, of fixed size

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values in with_values(batches, shared_table(piece_counter, ranks.value)):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(map(sum, values), pa.int64())], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_tokens long")
