"""Byte-pair encoding and decoding, with the encodings of shared prefixes computed once.

The encoding of a prefix is that of a shorter prefix plus one last token, and a token may
follow another exactly if the two, encoded as one string, come out as the same two. So the
last token is all the state that a trie node needs. Which pairs may stand side by side is
found by running the merges on the pair, and remembered.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.llm.storage import in_parts
from chatframes.llm.subwords import Vocabulary, WordMemo, default_path, walk_trie


#: The rank of what never happens.
_NEVER = float("inf")


class Encoder:
    """Encodes words by merges, each of which comes after those that make its two parts, as training gives them."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._pieces = {i: piece for piece, i in vocabulary.ids.items()}
        self._edges: dict[int, tuple[list, list]] = {}
        self._fits: dict[int, bool] = {}
        self._known = WordMemo(self._encoded)

    def __reduce__(self):
        return Encoder, (self.vocabulary,)

    def merged(self, text: bytes) -> Iterator[tuple[float, list[bytes]]]:
        """The plain algorithm: join the pair of lowest rank, leftmost first, until none is left.

        Yields the parts before each merge with its rank, at the end with that of no merge.
        """
        parts, ranks = [text[i:i + 1] for i in range(len(text))], self.vocabulary.merges
        while True:
            rank, i = min(((ranks.get(pair, _NEVER), i) for i, pair in enumerate(zip(parts, parts[1:]))),
                          default=(_NEVER, 0))
            yield rank, parts
            if rank == _NEVER:
                return
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _edges_of(self, token: int) -> tuple[list, list]:
        """What stands first, and what stands last, while a token is merged: each part with the rank that ends it.

        Both are empty for a token that the merges never make.
        """
        if token not in self._edges:
            edges: tuple[list, list] = [], []
            before = 0
            for rank, parts in self.merged(self._pieces[token]):
                for edge, part in zip(edges, (parts[0], parts[-1])):
                    if edge and edge[-1][0] != part:
                        edge[-1] = edge[-1][0], before
                    if not edge or edge[-1][0] != part:
                        edge.append((part, _NEVER))
                before = rank
            self._edges[token] = edges if len(parts) == 1 else ([], [])
        return self._edges[token]

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether no merge joins the last part of one token and the first part of the next while they grow."""
        left, right, ranks = self._edges_of(before)[1], self._edges_of(token)[0], self.vocabulary.merges
        i = j = 0
        while i < len(left) and j < len(right):
            (last, left_until), (first, right_until) = left[i], right[j]
            rank = ranks.get((last, first), _NEVER)
            if rank < left_until and rank <= right_until:
                return False
            if left_until == right_until == _NEVER:
                return True
            if left_until <= right_until:
                i += 1
            else:
                j += 1
        return False

    def _last_token(self, word: bytes, path: list[tuple | None]) -> tuple:
        """The last token of the prefix that ends here, with the state before it."""
        end, ids, known = len(path), self.vocabulary.ids, self._fits
        # only one token can be right; it's usually short, so short ones are tried first
        for start in range(end - 1, max(-1, end - self.vocabulary.longest - 1), -1):
            token = ids.get(word[start:end])
            if token is not None:
                state = path[start]
                if state is None:
                    if self._edges_of(token)[0]:
                        return token, None
                    continue
                pair = state[0] << 32 | token
                fits = known.get(pair)
                if fits is None:
                    if len(known) > 1_000_000:
                        known.clear()
                    fits = known[pair] = self._may_follow(state[0], token)
                if fits:
                    return token, state
        raise ValueError(f"the vocabulary has no token for {word[end - 1:end]!r}")

    def _encoded(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        special = self.vocabulary.special
        out = {w: (special[w],) for w in words if w in special}
        texts = {w.encode(): w for w in words if w not in special}
        for word, path in walk_trie(texts, None, self._last_token):
            tokens, state = [], path[-1]
            while state:
                token, state = state
                tokens.append(token)
            out[texts[word]] = tuple(reversed(tokens))
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text; distinct words of all the texts share one trie."""
        split = [self.vocabulary.words(t) for t in texts]
        known = self._known(chain.from_iterable(split))
        return [list(chain.from_iterable(map(known.__getitem__, words))) for words in split]


def encode(docs: DataFrame, path: str | None = None, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add `ids_col`, the token ids of each whole text, as an array of int.

    `path` names a byte-level vocabulary file (by default byte_bpe_50k.json in TOKENIZER_DIR). It is
    read once and sent to the executors; its size doesn't depend on the data. Strings of special
    tokens become their ids. A null or empty text gives an empty array. All rows and other columns
    stay as they are; a column that has the new one's name is replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(Vocabulary(path or default_path())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = batch.column(text_col).to_pylist()
            ids = pa.array(encoder.value.encode([t or "" for t in texts]), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, ids_col])

    rest = docs.drop(ids_col) if ids_col != text_col else docs
    return rest.mapInArrow(run, rest.limit(0).withColumn(ids_col, F.lit(None).cast("array<int>")).schema)


def decode(encoded: DataFrame, path: str | None = None, ids_col: str = "token_ids",
           text_col: str = "decoded") -> DataFrame:
    """Add `text_col`, the text of the token ids. Bytes that aren't valid UTF-8 become replacement characters.

    Null ids give an empty text; an id outside the vocabulary is an error. All rows and other columns stay.
    """
    vocabulary = Vocabulary(path or default_path())
    pieces = {i: p for p, i in vocabulary.ids.items()} | {i: s.encode() for s, i in vocabulary.special.items()}
    table = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            ids = batch.column(ids_col)
            found = list(map(table.value.__getitem__, ids.flatten().to_numpy(zero_copy_only=False).tolist()))
            ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
            texts = [b"".join(found[a:b]).decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, text_col])

    rest = encoded.drop(text_col)
    return rest.mapInArrow(run, rest.limit(0).withColumn(text_col, F.lit("")).schema)
