"""Count unigram tokenizer tokens using dynamic programming over a trie.

Pieces never cross a word boundary, so a text's token count is the sum over its pre-tokens. Each
block's distinct pre-tokens are inserted into a trie. The best segmentation of a prefix does not
depend on what follows, so it is computed once per node, and counts are read at the terminal nodes.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from quotelake.llm.words import make_text_udf

_WORD_START = "▁"
_PRE_TOKEN = re.compile(f"{_WORD_START}+[^{_WORD_START}]*|[^{_WORD_START}]+")
# SentencePiece scores an unknown character this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0
# Larger blocks share more prefixes. Only their distinct pre-tokens are held as strings.
_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class UnigramModel:
    """Piece log-probabilities and the SentencePiece model used for text normalisation."""

    scores: dict[str, float]
    byte_fallback: bool
    serialized: bytes

    @classmethod
    def load(cls, path: str) -> "UnigramModel":
        """Load a pretrained SentencePiece model file.

        Unigram models are used as is. BPE models store merge ranks instead of probabilities, so
        probabilities are estimated with Zipf's law. Their token counts come from a unigram
        segmentation over the BPE vocabulary, which only approximates the merge-based segmentation.
        """
        serialized = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=serialized)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = [model.get_score(i) for i in piece_ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
            scores = [
                -math.log(rank * harmonic_sum) for rank in range(1, len(piece_ids) + 1)
            ]
        pieces = model.id_to_piece(piece_ids)
        if any(_WORD_START in piece.lstrip(_WORD_START) for piece in pieces):
            raise ValueError("pieces that span several words are not supported")
        byte_fallback = any(map(model.is_byte, range(len(model))))
        return cls(dict(zip(pieces, scores)), byte_fallback, serialized)


def count_tokens(
    docs: DataFrame, model: UnigramModel, *, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the length of the most likely segmentation, excluding special tokens.

    Out-of-vocabulary characters count as one token per UTF-8 byte, or as one token per consecutive
    run if the model has no byte fallback. Ties go to the segmentation with the longest final piece.
    Null and empty texts have 0 tokens, and identical texts get identical counts. Texts and words
    are never truncated. Runs in a single pass without a shuffle.
    """
    segmenter = _Segmenter(model)
    serialized = model.serialized

    def count_block(texts: pa.Array) -> pa.Array:
        normalise = SentencePieceProcessor(model_proto=serialized).normalize
        word_to_id: dict[str, int] = defaultdict(count().__next__)
        encoded_texts = []
        for raw_text in texts.cast(pa.binary()).fill_null(b""):
            pre_tokens = _PRE_TOKEN.findall(
                normalise(raw_text.as_py().decode(errors="replace"))
            )
            encoded_texts.append(
                np.fromiter(map(word_to_id.__getitem__, pre_tokens), np.int32)
            )
        sorted_words = sorted(word_to_id)
        token_counts = np.zeros(len(sorted_words), np.int64)
        token_counts[[word_to_id[word] for word in sorted_words]] = list(
            segmenter.terminal_counts(iter_trie_branches(sorted_words))
        )
        return pa.array(
            [token_counts[word_ids].sum() for word_ids in encoded_texts], pa.int64()
        )

    n_tokens = make_text_udf(count_block, "long", _BLOCK_BYTES)(
        col(text).cast("string")
    )
    return docs.withColumn("n_tokens", n_tokens)


def iter_trie_branches(sorted_words: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Yield the trie branches for sorted, distinct words in depth-first order.

    Each word yields ``(depth, suffix)``: the length of its common prefix with the previous word,
    and the remaining characters. Each of those is a new node, and the last is the terminal node.
    """
    prev_word = ""
    for word in sorted_words:
        depth = 0
        for prev_char, char in zip(prev_word, word):
            if prev_char != char:
                break
            depth += 1
        yield depth, word[depth:]
        prev_word = word


class _Segmenter:
    """The Viterbi forward pass of a unigram model."""

    def __init__(self, model: UnigramModel):
        prefixes = {
            piece[:end] for piece in model.scores for end in range(1, len(piece))
        }
        self._scores = dict.fromkeys(prefixes, -math.inf) | model.scores
        self._characters = {piece for piece in model.scores if len(piece) == 1}
        self._unknown = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = model.byte_fallback

    def terminal_counts(self, branches: Iterable[tuple[int, str]]) -> Iterator[int]:
        """Yield the token count at each branch's terminal node, visiting every trie node once.

        Each node stores the score and token count of its best segmentation, whether that ends in an
        unknown character, and the partial piece matches, each with its starting score and count.
        """
        get_score = self._scores.get
        known_chars = self._characters
        path = [(0.0, 0, False, [("", 0.0, 0)])]
        for depth, suffix in branches:
            del path[depth + 1 :]
            for char in suffix:
                prev_score, prev_count, prev_is_unknown, candidates = path[-1]
                best_score = -math.inf
                best_count = 0
                is_unknown = False
                next_candidates = []
                for piece, start_score, start_count in candidates:
                    piece += char
                    score = get_score(piece)
                    if score is not None:
                        next_candidates.append((piece, start_score, start_count))
                        if start_score + score > best_score:
                            best_score = start_score + score
                            best_count = start_count + 1
                if char not in known_chars and prev_score + self._unknown > best_score:
                    n_added = (
                        len(char.encode())
                        if self._byte_fallback
                        else not prev_is_unknown
                    )
                    best_score = prev_score + self._unknown
                    best_count = prev_count + n_added
                    is_unknown = True
                next_candidates.append(("", best_score, best_count))
                path.append((best_score, best_count, is_unknown, next_candidates))
            yield path[-1][1]
