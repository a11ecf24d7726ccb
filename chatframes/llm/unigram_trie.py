"""Token counts under a unigram model, by dynamic programming over a trie of distinct words.

The best way to cut a prefix depends on that prefix alone, so its score is computed once for
all words that begin with it. Each word's count is kept at its end in the trie and added up
for every document that holds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame

from chatframes.llm.storage import in_parts
from chatframes.llm.subwords import Vocabulary, WordMemo, default_path, walk_trie


class TokenCounter:
    """Piece probabilities follow Zipf's law over the vocabulary's order, which is by frequency."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        total = log(sum(1 / (i + 1) for i in range(len(vocabulary.ids))))
        self._scores = {piece: -log(i + 1) - total for piece, i in vocabulary.ids.items()}
        self._known = WordMemo(self._counted)

    def __reduce__(self):
        return TokenCounter, (self.vocabulary,)

    def _forward(self, word: bytes, path: list[tuple[float, int]]) -> tuple[float, int]:
        """The best score of a prefix and its number of tokens, negated, so that fewer win a tie."""
        end, scores, best = len(path), self._scores, None
        for start in range(max(0, end - self.vocabulary.longest), end):
            score = scores.get(word[start:end])
            if score is not None:
                before, tokens = path[start]
                score += before
                if best is None or score > best[0] or score == best[0] and tokens - 1 > best[1]:
                    best = score, tokens - 1
        if best is None:
            raise ValueError(f"the vocabulary has no token for {word[end - 1:end]!r}")
        return best

    def _counted(self, words: Iterable[str]) -> dict[str, tuple[int, float]]:
        out = {w: (1, 0.0) for w in words if w in self.vocabulary.special}
        texts = {w.encode(): w for w in words if w not in self.vocabulary.special}
        for word, path in walk_trie(texts, (0.0, 0), self._forward):
            score, tokens = path[-1]
            out[texts[word]] = -tokens, score
        return out

    def count(self, texts: list[str]) -> Iterator[tuple[int, int, float]]:
        """Words, tokens and log-probability of each text's best segmentation; all texts share one trie."""
        split = [self.vocabulary.words(t) for t in texts]
        known = self._known(chain.from_iterable(split))
        tokens, scores = ({w: x[i] for w, x in known.items()}.__getitem__ for i in (0, 1))
        for words in split:
            yield len(words), sum(map(tokens, words)), sum(map(scores, words))


def count_tokens(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `n_words`, `n_tokens` and `log_prob` of each whole text.

    Tokens are those of the likeliest segmentation; a special token's string is one token of
    probability 1. `path` names a byte-level vocabulary file (by default byte_bpe_50k.json in
    TOKENIZER_DIR), read once and sent to the executors. A null or empty text has no tokens and
    log-probability 0. There is one row for each row of `docs`, repeated or not; ids may be null
    and other columns are ignored.
    """
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter(Vocabulary(path or default_path())))
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            words, tokens, scores = zip(*counter.value.count([t or "" for t in batch.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array(scores, pa.float64())], ["doc_id", "n_words", "n_tokens", "log_prob"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long, log_prob double")
