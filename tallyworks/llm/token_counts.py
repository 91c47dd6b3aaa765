"""Corpus token counts and length statistics for a given tokenizer.

Texts are tokenized once and aggregated into an exact length histogram. Its suffix sums give totals,
quantiles and the truncation loss at any context limit without rescanning the texts.
"""

import base64
import math
import os
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_batches
from tallyworks.llm.columns import normalized_text
from tallyworks.operators.ranking import with_running_totals
from tallyworks.storage.scratch import materialize

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex for byte-level BPE rank files. Consuming whitespace in blocks of 256 gives
# the same matches, but prevents a regex stack overflow on very long runs.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256})*\s+(?!\S)|\s+"

TokenCounter = Callable[[str], int]


def _rank_file_counter(vocabulary: bytes) -> TokenCounter:
    import tiktoken

    entries = map(bytes.split, vocabulary.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


def _json_counter(vocabulary: bytes) -> TokenCounter:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _sentencepiece_counter(vocabulary: bytes) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda text: len(processor.encode(text))


_COUNTERS = {
    ".tiktoken": _rank_file_counter,
    ".json": _json_counter,
    ".model": _sentencepiece_counter,
}


def default_vocabulary_path() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a vocabulary, or the folder of {DEFAULT_VOCABULARY} in TOKENIZER_DIR"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Return ``(doc_id, n_tokens)`` for each row. Null and empty texts have 0 tokens.

    The vocabulary is a ``.tiktoken`` rank file, a ``tokenizers`` ``.json`` or a SentencePiece
    ``.model``. It is read on the driver and broadcast to the executors. No special tokens are
    added, and any that appear in the input are encoded as ordinary text.
    """
    path = vocabulary_path or default_vocabulary_path()
    make_counter = _COUNTERS.get(os.path.splitext(path)[1])
    if make_counter is None:
        raise ValueError(f"{path} must end in one of {', '.join(_COUNTERS)}")
    with open(path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = make_counter(vocabulary.value)
        for batch in batches:
            lengths = pa.array(
                (counter(text.as_py()) for text in batch["text"]), pa.int64()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": lengths})

    texts = docs.select(F.col("doc_id").cast("bigint"), normalized_text())
    return map_batches(texts, count_batch_tokens, "doc_id bigint, n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``n_tokens``. Documents are not deduplicated.

    ``n_docs`` counts documents of exactly that length. ``docs_at_least`` and ``tokens_at_least``
    are suffix sums, so the row with the smallest length holds the corpus totals.
    ``truncated_tokens`` is the token total after truncating every document to that length, and
    ``quantile`` is the fraction of documents that need no truncation.
    """
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    counts = materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    total_docs, total_tokens = (
        counts.agg(F.sum(n_docs), F.sum(n_docs * length)).fillna(0).first()
    )
    suffix_sums = with_running_totals(
        counts, [length.desc()], docs_at_least=n_docs, tokens_at_least=n_docs * length
    )
    tokens_lost = F.col("tokens_at_least") - length * F.col("docs_at_least")
    cumulative_docs = total_docs - F.col("docs_at_least") + n_docs
    return suffix_sums.withColumns(
        {
            "truncated_tokens": total_tokens - tokens_lost,
            "quantile": cumulative_docs / max(total_docs, 1),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``(context_limit, docs_cut, tokens_kept, tokens_lost)`` for each context limit.

    All counts are zero if the histogram is empty.
    """
    limit_structs = []
    for limit in limits:
        exceeds_limit = F.col("n_tokens") > limit
        n_long_docs, long_doc_tokens = (
            F.zeroifnull(F.max(F.when(exceeds_limit, F.col(name))))
            for name in ("docs_at_least", "tokens_at_least")
        )
        tokens_lost = long_doc_tokens - limit * n_long_docs
        tokens_kept = F.zeroifnull(F.max("tokens_at_least")) - tokens_lost
        limit_structs.append(
            F.struct(
                F.lit(limit).cast("bigint").alias("context_limit"),
                n_long_docs.alias("docs_cut"),
                tokens_kept.alias("tokens_kept"),
                tokens_lost.alias("tokens_lost"),
            )
        )
    return histogram.agg(F.array(*limit_structs).alias("answers")).select(
        F.inline("answers")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the exact length quantile for each probability as ``(share, n_tokens)``.

    ``n_tokens`` is the smallest length that covers at least that fraction of documents, or null if
    the histogram is empty.
    """
    total_docs = histogram.agg(F.max("docs_at_least")).first()[0] or 0
    cumulative_docs = total_docs - F.col("docs_at_least") + F.col("n_docs")
    quantile_structs = []
    for probability in probabilities:
        target_rank = math.ceil(Fraction(str(probability)) * total_docs)
        length = F.min(F.when(cumulative_docs >= target_rank, F.col("n_tokens")))
        quantile_structs.append(
            F.struct(F.lit(float(probability)).alias("share"), length.alias("n_tokens"))
        )
    return histogram.agg(F.array(*quantile_structs).alias("answers")).select(
        F.inline("answers")
    )
