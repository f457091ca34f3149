"""Deduplicate lines that repeat across documents, such as menus, footers and quoted passages.

A line's *key* is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased. Keys are hashed to
128 bits, and only the hashes are shuffled. The distinct hashes are partitioned into shards. Within each shard, a
minimal perfect hash indexes three arrays: a 64-bit fingerprint, the number of documents containing the line, and the
smallest of their ids (the line's *owner*). Documents then probe these arrays, which avoids a join on lines.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, col, expr
from xxhash import xxh3_128_digest

from siftgate.functions.sql import aliased
from siftgate.llm.batches import (
    as_bytes,
    apply_batch_udf,
    slice_by_bytes,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from siftgate.llm.perfect_hash import PerfectHash
from siftgate.operators.joins import salted_join
from siftgate.sources.scratch import borrowed_folder, materialize_with_metrics

# Caps the size of the broadcast list of hot shards. Shards only exceed their target size beyond a trillion lines.
MAX_SHARDS = 2**20

_SHARD_SCHEMA = "shard int, level_sizes array<bigint>, bits binary, fingerprints binary, counts binary, owners binary"
_RESULT_SCHEMA = "struct<text: string, n_lines: bigint, n_dropped: bigint>"
_OWNER_ID = f"coalesce(bigint(doc_id), {2**63 - 1})"


@dataclass(frozen=True)
class LineIndex:
    """A materialized index with one row of arrays per shard. `n_bytes` is their total size, about 20 bytes per line."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_chars: int


def dedup_lines(
    docs: DataFrame, min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """Drop lines whose key occurs in at least `min_documents` rows, except from the smallest `doc_id` containing it.

    Keys shorter than `min_chars` code points are always kept. Replaces `text` with the remaining lines and adds
    `n_lines` (the count before dropping) and `n_dropped`. Null or empty text counts as one empty line. Rows with the
    same id keep and drop the same keys, and null ids sort last. All rows are preserved, existing columns with the
    output names are overwritten, and empty input returns an empty DataFrame.
    """
    return drop_indexed_lines(docs, build_line_index(docs, min_chars), min_documents)


def build_line_index(
    docs: DataFrame,
    min_chars: int = 10,
    min_documents: int = 2,
    lines_per_shard: int = 2**20,
) -> LineIndex:
    """Build an index of the distinct keys in `docs`, omitting those that occur in fewer than `min_documents` rows.

    Each shard covers about `lines_per_shard` lines of the corpus. When a frequent line skews a shard beyond that, its
    `copies` column gives the number of tasks to spread its probes across.
    """
    corpus_metrics = Observation()
    distinct_keys_df = (
        _hash_lines(docs, min_chars)
        .groupBy("address", "fingerprint")
        .agg(*aliased(documents="count(*)", owner="min(owner)"))
        .observe(corpus_metrics, *aliased(lines="sum(documents)"))
        .filter(f"documents >= {min_documents}")
    )

    def build_shard(lines: pa.Table) -> pa.Table:
        keys = _keys(lines)
        doc_counts = lines["documents"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        slot_order = np.argsort(perfect_hash(keys))
        shard = {
            "shard": lines["shard"][:1],
            "level_sizes": [perfect_hash.level_sizes],
            "bits": [perfect_hash.bits],
            "fingerprints": [keys[slot_order, 1].astype("<u8").tobytes()],
            "counts": [
                doc_counts[slot_order].clip(max=2**32 - 1).astype("<u4").tobytes()
            ],
            "owners": [lines["owner"].to_numpy()[slot_order].astype("<i8").tobytes()],
            "copies": [math.ceil(doc_counts.sum() / lines_per_shard)],
        }
        return pa.table(shard)

    with borrowed_folder(docs.sparkSession) as scratch_dir:
        distinct_keys_df, key_metrics = materialize_with_metrics(
            distinct_keys_df, scratch_dir, lines="count(*)"
        )
        n_shards = (
            min(math.ceil(corpus_metrics.get["lines"] / lines_per_shard), MAX_SHARDS)
            if key_metrics["lines"]
            else 1
        )
        shards_df = (
            _assign_shards(distinct_keys_df, n_shards)
            .groupBy("shard")
            .applyInArrow(build_shard, f"{_SHARD_SCHEMA}, copies bigint")
        )
        size_expr = (
            "sum(length(bits) + length(fingerprints) + length(counts) + length(owners))"
        )
        shards_df, shard_metrics = materialize_with_metrics(
            shards_df, n_bytes=size_expr
        )
    return LineIndex(shards_df, n_shards, shard_metrics["n_bytes"] or 0, min_chars)


def drop_indexed_lines(
    docs: DataFrame,
    index: LineIndex,
    min_documents: int = 1,
    max_broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Drop lines that have a document count of at least `min_documents` in `index` and are owned by another document.

    The index may come from an earlier corpus. An index of up to `max_broadcast_bytes` is broadcast, which avoids
    shuffling the documents. A larger one stays distributed, and the documents' line hashes are shuffled to its shards.
    Both strategies return the same result.
    """
    if index.n_bytes <= max_broadcast_bytes:
        return with_struct_fields(docs, _probe_with_broadcast(index, min_documents))
    return _probe_with_shuffle(docs, index, min_documents)


class _Shard:
    def __init__(self, row: Mapping):
        self._slot_of = PerfectHash(row["level_sizes"], row["bits"])
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self._counts = np.frombuffer(row["counts"], "<u4")
        self._owners = np.frombuffer(row["owners"], "<i8")

    def drops(
        self, keys: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the keys to drop from their documents. The fingerprint check rejects unindexed keys."""
        slots = self._slot_of(keys)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == keys[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._owners[slots] != doc_ids)
        )


class _LineBatch:
    """Texts split into lines. `keys` holds the hashes of lines that meet `min_chars`, and `rows` their row indices."""

    def __init__(self, texts: pa.Array, min_chars: int):
        self._lines = [text.split(b"\n") for text in as_bytes(texts)]
        keys = [line.strip().lower() for lines in self._lines for line in lines]
        self._counted = np.array(
            [
                len(key) >= 4 * min_chars or len(key.decode()) >= min_chars
                for key in keys
            ],
            bool,
        )
        self.keys = np.frombuffer(
            b"".join(map(xxh3_128_digest, compress(keys, self._counted))), "<u8"
        ).reshape(-1, 2)
        self.rows = np.repeat(
            np.arange(len(texts)), [len(lines) for lines in self._lines]
        )[self._counted]

    def without(self, drop_mask: np.ndarray) -> list[tuple[bytes, int, int]]:
        """Apply a drop mask aligned with `keys` and return (remaining text, line count, dropped count) per text."""
        keep_mask = np.ones(len(self._counted), bool)
        keep_mask[self._counted] = ~drop_mask
        keep_flags = iter(keep_mask.tolist())
        filtered_lines = [list(compress(lines, keep_flags)) for lines in self._lines]
        return [
            (b"\n".join(remaining), len(lines), len(lines) - len(remaining))
            for lines, remaining in zip(self._lines, filtered_lines)
        ]


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per distinct key in each input row, with the hash split into `address` and `fingerprint`."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in map(batch.__getitem__, slice_by_bytes(batch["text"])):
                lines = _LineBatch(batch_slice["text"], min_chars)
                hash_halves = lines.keys.view(np.int64)
                hashes = pa.table(
                    {
                        "row": lines.rows,
                        "address": hash_halves[:, 0],
                        "fingerprint": hash_halves[:, 1],
                    }
                )
                hashes = hashes.group_by(
                    hashes.column_names, use_threads=False
                ).aggregate([])
                doc_columns = {
                    name: batch_slice[name].take(hashes["row"])
                    for name in ("owner", "version")
                }
                yield from pa.table(
                    doc_columns
                    | {name: hashes[name] for name in ("address", "fingerprint")}
                ).to_batches()

    texts_df = docs.select(
        *aliased(owner=_OWNER_ID, version="xxhash64(text)"),
        sanitize_text().alias("text"),
    )
    return texts_df.mapInArrow(
        hash_batches, "owner bigint, version bigint, address bigint, fingerprint bigint"
    )


def _assign_shards(hashes_df: DataFrame, n_shards: int) -> DataFrame:
    return hashes_df.select("*", *aliased(shard=f"int(pmod(address, {n_shards}))"))


def _keys(hashes: pa.Table) -> np.ndarray:
    return np.column_stack(
        [hashes["address"].to_numpy(), hashes["fingerprint"].to_numpy()]
    ).view(np.uint64)


def _probe_with_broadcast(index: LineIndex, min_documents: int) -> Column:
    broadcast_shards = index.shards.sparkSession.sparkContext.broadcast(
        [shard.asDict() for shard in index.shards.collect()]
    )
    n_shards = index.n_shards
    min_chars = index.min_chars

    def make_probe() -> Callable[[pa.Array, pa.Array], list]:
        shards = {shard["shard"]: _Shard(shard) for shard in broadcast_shards.value}

        def probe(texts: pa.Array, doc_ids: pa.Array) -> list:
            lines = _LineBatch(texts, min_chars)
            line_doc_ids = doc_ids.to_numpy()[lines.rows]
            shard_ids = lines.keys.view(np.int64)[:, 0] % n_shards
            drop_mask = np.zeros(len(shard_ids), bool)
            for shard_id in shards.keys() & set(shard_ids.tolist()):
                in_shard = shard_ids == shard_id
                drop_mask[in_shard] = shards[shard_id].drops(
                    lines.keys[in_shard], line_doc_ids[in_shard], min_documents
                )
            return lines.without(drop_mask)

        return probe

    return apply_batch_udf(_RESULT_SCHEMA, make_probe, "text", expr(_OWNER_ID))


def _probe_with_shuffle(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    min_chars = index.min_chars

    def probe_shard(probes: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = _Shard(shard_table.to_pylist()[0]).drops(
            _keys(probes), probes["owner"].to_numpy(), min_documents
        )
        return probes.select(["owner", "version", "fingerprint"]).filter(drop_mask)

    def drop_lines(texts: pa.Array, duplicates: pa.Array) -> list:
        lines, duplicates = _LineBatch(texts, min_chars), [
            set(fingerprints or ()) for fingerprints in duplicates.to_pylist()
        ]
        row_fingerprints = zip(
            lines.rows.tolist(), lines.keys.view(np.int64)[:, 1].tolist()
        )
        return lines.without(
            np.array(
                [
                    fingerprint in duplicates[row]
                    for row, fingerprint in row_fingerprints
                ],
                bool,
            )
        )

    probes_df = (
        _assign_shards(_hash_lines(docs, min_chars), index.n_shards)
        .join(broadcast(index.shards.select("shard", "copies")), "shard")
        .selectExpr(
            "* EXCEPT (copies)",
            "pmod(xxhash64(owner, version, spark_partition_id()), copies) AS copy",
        )
    )
    replicas_df = index.shards.selectExpr(
        "* EXCEPT (copies)", "explode(sequence(0L, copies - 1)) AS copy"
    )
    duplicates_df = (
        probes_df.groupBy("shard", "copy")
        .cogroup(replicas_df.toDF(*replicas_df.columns).groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "owner bigint, version bigint, fingerprint bigint")
        .groupBy("owner", "version")
        .agg(*aliased(lost="collect_set(fingerprint)"))
    )
    keyed_df = docs.select(
        *aliased(owner=_OWNER_ID, version="xxhash64(text)", row="struct(*)")
    )
    duplicates_col = unique_column_name(docs, "_lost")
    joined_df = salted_join(keyed_df, duplicates_df, ["owner", "version"]).select(
        "row.*", col("lost").alias(duplicates_col)
    )
    return with_struct_fields(
        joined_df,
        apply_batch_udf(_RESULT_SCHEMA, lambda: drop_lines, "text", duplicates_col),
    ).drop(duplicates_col)
