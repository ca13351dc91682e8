"""Exact BM25 top-k search over a sharded inverted index.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A document's score is the sum
over the query's distinct words of ``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``, where
``idf = ln(1 + (N - df + 0.5) / (df + 0.5))``. N, df and the mean length are corpus-wide statistics, so results do
not depend on the sharding. Scores use fixed-point arithmetic with about six digits of precision.
"""

import json
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthlog.functions.arrays import lengths_to_offsets
from hearthlog.llm.batches import (
    ALPHANUMERIC,
    BATCH_BYTES,
    add_batch_columns,
    limit_arrow_batch_size,
    rebatch,
    split_words,
    to_utf8_bytes,
)
from hearthlog.llm.wand import Block, TopKSearcher, build_shard, build_inverted_index
from hearthlog.session import scratch_folder
from hearthlog.storage.files import FileSystem
from hearthlog.storage.task_files import open_store

_SHARD_SCHEMA = "words array<binary>, n_docs array<bigint>, blocks array<array<binary>>, shard_group int"
_HIT_SCHEMA = "query_id bigint, doc_id bigint, score double"

# Per-query overhead added to the text size when sizing batches: one row of scores for one block.
_BYTES_PER_QUERY = 2048


class SearchIndex:
    """An inverted index stored in ``folder``, which must be accessible to executors through PyArrow."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._files = FileSystem(spark, folder)
        self.folder = self._files.absolute(folder)

    def build(
        self,
        docs: DataFrame,
        *,
        doc_id: str = "doc_id",
        text: str = "text",
        k1: float = 1.2,
        b: float = 0.75,
        shard_bytes: int = 8 << 20,
        shards_per_task: int = 16,
        block_docs: int = 256,
    ) -> "SearchIndex":
        """Index ``docs`` within its input partitions, without a shuffle. The folder must not already contain an index.

        Null or empty text counts as a document of length 0 and never matches. Rows with a null id are dropped, and
        duplicate rows are indexed as separate documents.

        Args:
            doc_id: Name of the integer id column.
            shard_bytes: Target bytes of text per shard. A task holds one shard in memory at a time.
            shards_per_task: Number of shards scanned per search task. Pruning thresholds carry over between them.
            block_docs: Number of documents per block for block-max pruning. Must be less than 65,536.
        """
        if not 0 < block_docs < 1 << 16:
            raise ValueError("block_docs must lie between 1 and 65,535.")
        text_df = _select_id_and_text(docs, doc_id, text)
        lengths_df = add_batch_columns(
            text_df, F.col("text"), _lengths, "length bigint"
        )
        n_docs, n_words, n_bytes = lengths_df.agg(
            F.count("*"), F.sum("length"), F.sum(F.length("text"))
        ).first()
        mean_length = n_words / n_docs if n_words else 1.0
        n_groups = max(1, ceil((n_bytes or 0) / shard_bytes / shards_per_task))

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_index, batch in enumerate(
                rebatch(batches, shard_bytes), TaskContext.get().partitionId()
            ):
                doc_ids = batch["id"].to_numpy()
                words, doc_freqs, blocks = build_shard(
                    doc_ids, batch["text"], mean_length, k1, b, block_docs
                )
                yield pa.record_batch(
                    {
                        "words": pa.ListArray.from_arrays([0, len(words)], words),
                        "n_docs": pa.ListArray.from_arrays([0, len(words)], doc_freqs),
                        "blocks": [[block.packed() for block in blocks]],
                        "shard_group": pa.array([shard_index % n_groups], pa.int32()),
                    }
                )

        writer = (
            text_df.mapInArrow(build_shards, _SHARD_SCHEMA)
            .write.partitionBy("shard_group")
            .option("maxRecordsPerFile", 1)
        )
        writer.option("parquet.enable.dictionary", False).parquet(
            f"{self.folder}/shards"
        )
        statistics = {
            "n_docs": n_docs,
            "n_groups": n_groups,
            "mean_length": mean_length,
            "k1": k1,
            "b": b,
        }
        self._files.write_text(f"{self.folder}/statistics.json", json.dumps(statistics))
        return self

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        *,
        query_id: str = "query_id",
        text: str = "text",
        batch_bytes: int = 24 << 20,
    ) -> DataFrame:
        """Return the top ``k`` documents per query as ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

        Ties are broken by ascending ``doc_id``. A document must share a word with the query to match, so null or empty
        queries return no hits. Rows with the same id are merged into one query, and rows with a null id are dropped.

        There is no limit on query count or length. Queries are written in batches of about ``batch_bytes``, and each
        task searches one shard group for one batch. Neither side is broadcast or replicated through a shuffle.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        limit_arrow_batch_size(self.spark)
        statistics = json.loads(self._files.read_text(f"{self.folder}/statistics.json"))
        n_docs = statistics["n_docs"]
        n_groups = statistics["n_groups"]
        k1 = statistics["k1"]
        batch_folder, n_batches = self._store_batches(
            _select_id_and_text(queries_df, query_id, text), batch_bytes
        )
        shard_folder = f"{self.folder}/shards"

        def search_groups(
            task_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for task_id in (
                task_id for batch in task_batches for task_id in batch["id"].to_pylist()
            ):
                group_id, batch_id = divmod(task_id, n_batches)
                if not (
                    query_tables := list(
                        _iter_parquet_tables(f"{batch_folder}/batch={batch_id}")
                    )
                ):
                    continue
                words, query_ids, doc_freqs = (
                    column.combine_chunks()
                    for column in pa.concat_tables(query_tables).columns
                )
                idfs = np.log1p(
                    (n_docs - doc_freqs.to_numpy() + 0.5) / (doc_freqs.to_numpy() + 0.5)
                )
                searcher = TopKSearcher(words, idfs * (k1 + 1), query_ids, k)
                group_folder = f"{shard_folder}/shard_group={group_id}"
                searcher.search(
                    [
                        shard["words"][0].values
                        for shard in _iter_parquet_tables(group_folder, ["words"])
                    ],
                    (
                        map(Block.unpack, shard["blocks"][0])
                        for shard in _iter_parquet_tables(group_folder, ["blocks"])
                    ),
                )
                yield pa.record_batch(
                    list(searcher.hits()), names=["query_id", "doc_id", "score"]
                )

        n_tasks = n_batches * n_groups
        tasks_df = self.spark.range(
            n_tasks,
            numPartitions=min(n_tasks, 64 * self.spark.sparkContext.defaultParallelism),
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
        )
        ranked_df = tasks_df.mapInArrow(search_groups, _HIT_SCHEMA).select(
            "query_id", rank.alias("rank"), "doc_id", "score"
        )
        return ranked_df.filter(F.col("rank") <= k)

    def document_frequencies(self) -> DataFrame:
        """Return each ``word`` in the corpus, as bytes, with its document frequency ``df``."""
        shards_df = self.spark.read.schema(_SHARD_SCHEMA).parquet(
            f"{self.folder}/shards"
        )
        shard_freqs_df = shards_df.select(F.inline(F.arrays_zip("words", "n_docs")))
        return shard_freqs_df.groupBy(F.col("words").alias("word")).agg(
            F.sum("n_docs").alias("df")
        )

    def _store_batches(
        self, queries_df: DataFrame, batch_bytes: int
    ) -> tuple[str, int]:
        """Write query batches, inverting them first so that frequent words do not skew the document frequency join."""
        n_bytes = queries_df.agg(F.sum(F.length("text") + _BYTES_PER_QUERY)).first()[0]
        n_batches = max(1, ceil((n_bytes or 0) / batch_bytes))
        partitioned_df = queries_df.repartitionById(
            n_batches, F.pmod(F.hash("id"), F.lit(n_batches))
        )
        inverted_df = partitioned_df.mapInArrow(
            _invert_queries, "batch int, word binary, askers array<bigint>"
        )
        joined_df = inverted_df.join(self.document_frequencies(), "word").hint(
            "rebalance", "batch"
        )
        folder = scratch_folder(self.spark)
        output_df = joined_df.select("batch", "word", "askers", "df")
        output_df.write.partitionBy("batch").parquet(folder)
        return FileSystem(self.spark, folder).absolute(folder), n_batches


def _select_id_and_text(df: DataFrame, id_col: str, text: str) -> DataFrame:
    return df.select(
        F.col(id_col).cast("bigint").alias("id"), to_utf8_bytes(text).alias("text")
    ).filter("id IS NOT NULL")


def _lengths(texts: pa.Array) -> list[np.ndarray]:
    return [np.bincount(split_words(texts, ALPHANUMERIC)[1], minlength=len(texts))]


def _invert_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for queries in rebatch(batches, BATCH_BYTES):
        words, term_ids, row_indices, _ = build_inverted_index(queries["text"])
        query_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(term_ids)), queries["id"].take(row_indices)
        )
        batch_ids = np.full(len(words), TaskContext.get().partitionId(), np.int32)
        yield pa.record_batch({"batch": batch_ids, "word": words, "askers": query_ids})


def _iter_parquet_tables(
    folder: str, columns: list[str] | None = None
) -> Iterator[pa.Table]:
    """Yield one table per Parquet file in ``folder``, in path order. Yield nothing if the folder does not exist."""
    store, path = open_store(folder)
    for file in sorted(
        store.get_file_info(FileSelector(path, allow_not_found=True)),
        key=lambda file: file.path,
    ):
        if file.extension == "parquet":
            with store.open_input_file(file.path) as stream:
                yield pq.ParquetFile(stream).read(columns, use_threads=False)
