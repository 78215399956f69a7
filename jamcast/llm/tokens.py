"""Count byte-pair encoding (BPE) tokens without materializing them.

Each word starts as a linked list of single symbols. A min-heap orders the mergeable adjacent pairs
by rank. Each merge removes one symbol, so the token count is the number of symbols minus the number
of merges. Counting is a narrow transformation and needs no shuffle.
"""

import os
import re
from heapq import heapify, heappop, heappush

import sentencepiece
from pyspark.sql import DataFrame

from jamcast.llm.texts import make_slice_udf
from jamcast.parallel import pickle_module_by_value

pickle_module_by_value(__name__)

# Limits on entries and word length for each Python worker's token count cache (about 100 MB).
MAX_CACHED_WORDS = 1_000_000
MAX_CACHED_WORD_LENGTH = 32

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"


def read_ranks(model: str) -> dict[str, float]:
    """Load the merge rank of each piece in a SentencePiece BPE model. Lower ranks are merged first.

    ``model`` is a file path, or a file name in ``$TOKENIZER_DIR``. The model must use byte fallback and
    identity normalization, and have no pieces that span multiple words, as is typical for language models.
    """
    path = (
        model
        if os.path.dirname(model)
        else os.path.join(os.environ["TOKENIZER_DIR"], model)
    )
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_byte,
        tokenizer.is_unused,
    )
    ranks = {
        tokenizer.id_to_piece(piece_id).replace(_SPACE_MARK, " "): -tokenizer.get_score(
            piece_id
        )
        for piece_id in range(tokenizer.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    probe = "A  ﬁ\t "
    preserves_text = tokenizer.normalize(probe).replace(_SPACE_MARK, " ") == f" {probe}"
    has_byte_fallback = tokenizer.is_byte(tokenizer.piece_to_id("<0x00>"))
    if not (preserves_text and has_byte_fallback) or any(
        " " in piece.lstrip(" ") for piece in ranks
    ):
        raise ValueError(
            f"{path} changes its input, lacks byte pieces or merges across words"
        )
    return ranks


def word_pattern(ranks: dict[str, float]) -> re.Pattern:
    """Build a pre-tokenization regex that splits only where no piece can span: before spaces and at letter boundaries."""
    letters, expanded = set(), {"e"}
    while expanded != letters:
        letters = expanded
        expanded = letters.union(
            *(piece for piece in ranks if not letters.isdisjoint(piece))
        ) - {" "}
    char_class = re.escape("".join(sorted(letters)))
    return re.compile(f" *+(?:[{char_class}]+|[^ {char_class}]+)| +")


def count_merges(word: str, ranks: dict[str, float]) -> int:
    """Count the BPE merges in a word, merging the lowest-ranked adjacent pair first and the leftmost on ties."""
    n = len(word)
    # Symbols are indexed by start offset. A symbol merged into its left neighbour points past the end of the word.
    next_pos = list(range(1, n + 3))
    prev_pos = list(range(-1, n))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(n - 1)
        if (rank := ranks.get(word[pos : pos + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, start, end = heappop(heap)
        middle = next_pos[start]
        if next_pos[middle] != end:
            continue
        n_merges += 1
        next_pos[start], next_pos[middle], prev_pos[end] = end, n + 1, start
        prev_start = prev_pos[start]
        next_end = next_pos[end]
        if prev_start >= 0 and (rank := ranks.get(word[prev_start:end])) is not None:
            heappush(heap, (rank, prev_start, end))
        if next_end <= n and (rank := ranks.get(word[start:next_end])) is not None:
            heappush(heap, (rank, start, next_end))
    return n_merges


def _count_tokens(
    texts: list[bytes],
    pattern: re.Pattern,
    ranks: dict[str, float],
    cache: dict[str, int],
) -> list[int]:
    def count_word_tokens(word: str) -> int:
        # An out-of-vocabulary character falls back to its bytes, which never merge.
        n_symbols = len(word) + sum(
            [len(char.encode()) - 1 for char in word if char not in ranks]
        )
        count = n_symbols - count_merges(word, ranks)
        if len(cache) >= MAX_CACHED_WORDS:
            cache.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            cache[word] = count
        return count

    def count_text_tokens(text: bytes) -> int:
        prefixed_text = " " + text.decode(errors="replace").replace(_SPACE_MARK, " ")
        return sum(
            [
                cache.get(word) or count_word_tokens(word)
                for word in pattern.findall(prefixed_text)
            ]
        )

    return [count_text_tokens(text) if text else 0 for text in texts]


def with_token_count(
    docs: DataFrame, model: str, *, text: str = "text", output: str = "n_tokens"
) -> DataFrame:
    """Add a column ``output`` with the SentencePiece token count of each full text, excluding BOS and EOS tokens.

    See :func:`read_ranks` for ``model``; the file is only needed on the driver. A null or empty text has
    0 tokens, and strings such as ``<s>`` are treated as plain text. Each row is counted independently.
    """
    ranks = read_ranks(model)
    pattern = word_pattern(ranks)
    # Workers reuse their copy of a broadcast across tasks, so the empty dict serves as a per-worker cache.
    ranks_and_cache = docs.sparkSession.sparkContext.broadcast((ranks, {}))
    return docs.withColumn(
        output,
        make_slice_udf(
            lambda texts: _count_tokens(texts, pattern, *ranks_and_cache.value),
            "BIGINT",
        )(text),
    )
